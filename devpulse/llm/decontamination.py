"""Detect documents that leak benchmark test items, even when the text is reordered.

A seed is a short word n-gram. Documents and items are joined on their seeds, and each candidate
pair is compared by greedy string tiling, which matches the longest common spans first, regardless
of position. An item counts as leaked when the tiles cover enough of it. No text is shuffled: a
Bloom filter of the benchmark's seeds reduces each document to the few seeds that may match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm.ragged import Ragged
from devpulse.llm.tables import read_corpus, read_texts
from devpulse.llm.tiling import greedy_string_tiling
from devpulse.llm.words import hash_normalized_words, map_texts, hash_ngrams
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize, materialize_with_metrics

# Beyond this cap, a larger benchmark only adds false positives, which the exact join removes.
MAX_FILTER_BITS = 2**28
_BITS_PER_SEED = 256
_PROBE_SHIFTS = (0, 18, 36)

_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"
_DOCUMENT_KEY = ("doc_id", "text_id")


def _tokenize_items(texts: pa.Array, width: int) -> dict:
    words = hash_normalized_words(texts)
    return {"words": words.to_lists(), "seeds": hash_ngrams(words, width).to_lists()}


def _build_bloom_filter(seeds: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter sized for ``count`` seeds, as an array of 64-bit words."""
    num_bits = min(MAX_FILTER_BITS, 1 << (max(count, 1) * _BITS_PER_SEED).bit_length())
    probes = (
        F.shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["at"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitset


def _find_candidate_seeds(texts: pa.Array, width: int, bloom: Broadcast) -> dict:
    bitset = bloom.value
    seeds = hash_ngrams(hash_normalized_words(texts), width)
    indices = np.arange(len(seeds.values))
    for shift in _PROBE_SHIFTS:
        bit = (seeds.values[indices] >> shift) & (64 * len(bitset) - 1)
        indices = indices[(bitset[bit >> 6] >> (bit & 63)) & 1 == 1]
    candidates = Ragged(seeds.values[indices], np.searchsorted(indices, seeds.offsets))
    positions = candidates.like(indices - seeds.starts[candidates.owners])
    return {"seed": candidates.to_lists(), "in_doc": positions.to_lists()}


def _prune_common_seeds(seeds: DataFrame, width: int) -> DataFrame:
    """Drop each item's most frequent seeds, as long as they alone cannot cover enough of it.

    This stops boilerplate shared by many items, such as an instruction, from joining them all to
    every document that contains it. A document with enough coverage must match a remaining seed.
    """
    counts = seeds.groupBy("seed").agg(F.count("*").alias("count"))
    seeds = lookup_join(seeds, counts, ["seed"])
    word_position = F.explode(
        F.sequence("in_item", F.col("in_item") + width - 1)
    ).alias("word")
    by_frequency_desc = Window.partitionBy("item").orderBy(F.desc("limit"))
    thresholds = (
        seeds.select("item", "needed", "count", word_position)
        .repartition("item")
        .groupBy("item", "needed", "word")
        .agg(F.max("count").alias("limit"))
        .withColumn("rank", F.row_number().over(by_frequency_desc))
        .where("rank = needed")
        .select("item", "limit")
    )
    return (
        seeds.join(thresholds, "item")
        .where("count <= limit")
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    tile_type = pa.struct(
        [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
    )
    for batch in batches:
        tiles = []
        for words, hits in zip(batch["words"], batch["hits"]):
            # Where a seed matches, the document has the same words as the item.
            words, (doc_starts, item_starts) = (
                words.values.to_numpy(),
                hits.values.flatten(),
            )
            offsets = np.arange(width)
            positions = (doc_starts.to_numpy()[:, None] + offsets).ravel().tolist()
            tokens = words[item_starts.to_numpy()[:, None] + offsets].ravel().tolist()
            tiles.append(
                greedy_string_tiling(
                    words.tolist(), dict(zip(positions, tokens)), width
                )
            )
        output_batch = batch.drop_columns(["words", "hits"])
        yield output_batch.append_column("tiles", pa.array(tiles, pa.list_(tile_type)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 50,
    min_tile: int = 4,
    min_covered: int = 8,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``tiles`` meet the coverage threshold.

    Matching ignores case and punctuation, and word positions are zero-based. A tile has at least
    ``min_tile`` words. Tiles must cover ``percent`` of an item, and ``min_covered`` words unless
    they cover all of it; ``coverage`` is the fraction covered.

    A null text, or one shorter than a tile, matches nothing. Items with the same words are
    deduplicated to their lowest id, and duplicate rows of ``docs`` count once. A null id is treated
    like any other id. Other columns are ignored, and if either table is empty, so is the result.
    """
    if not 0 < percent <= 100 or min_tile < 1:
        raise ValueError(
            "Tiles need a word at least, and a coverage from 1 to 100 percent"
        )
    tokenized = map_texts(
        partial(_tokenize_items, width=min_tile), "words array<long>, seeds array<long>"
    )
    num_words = F.size("words")
    required_by_percent = F.ceil(num_words.cast("long") * percent / 100)
    required_words = F.greatest(
        required_by_percent, F.least(num_words, F.lit(min_covered))
    )
    items, metrics = materialize_with_metrics(
        benchmark.select("item_id", tokenized.alias("parsed"))
        .groupBy("parsed.words", "parsed.seeds")
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumns(
            {"item": F.monotonically_increasing_id(), "needed": required_words}
        ),
        seeds=coalesce_zero(F.sum(F.size("seeds"))),
    )
    seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("in_item", "seed")
    )

    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds, metrics["seeds"])
    )
    candidate_seeds = map_texts(
        partial(_find_candidate_seeds, width=min_tile, bloom=bloom),
        "seed array<long>, in_doc array<long>",
    )
    key_columns = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        "text"
    ).alias("text_id")
    hits = materialize(
        docs.select(*key_columns, candidate_seeds.alias("likely"))
        .select(*_DOCUMENT_KEY, "likely.*")
        .select(*_DOCUMENT_KEY, F.inline(F.arrays_zip("seed", "in_doc")))
    )

    seed_matches = (
        hits.drop("in_doc")
        .distinct()
        .join(_prune_common_seeds(seeds, min_tile), "seed")
    )
    seed_positions = seeds.groupBy("item", "seed").agg(
        F.min("in_item").alias("in_item")
    )
    candidate_pairs = (
        lookup_join(
            seed_matches.drop("seed").distinct().join(seed_positions, "item"),
            hits,
            [*_DOCUMENT_KEY, "seed"],
        )
        .groupBy(*_DOCUMENT_KEY, "item")
        .agg(F.collect_set(F.struct("in_doc", "in_item")).alias("hits"))
        .join(items, "item")
        .where(F.size("hits") * min_tile >= F.col("needed"))
        .select("doc_id", "item_id", "needed", num_words.alias("size"), "words", "hits")
    )
    tiled_pairs = candidate_pairs.mapInArrow(
        partial(_tile_pairs, width=min_tile),
        f"doc_id long, item_id long, needed long, size int, tiles {_TILES_SCHEMA}",
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return tiled_pairs.where(covered_words >= F.col("needed")).select(
        "doc_id", "item_id", (covered_words / F.col("size")).alias("coverage"), "tiles"
    )


def flag_contaminated_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count, ``n_items``.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by lowest id. Rows with the same ``doc_id`` get the same result.
    """
    sort_key = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
    )
    worst_leaks = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("worst")
    )
    return lookup_join(
        docs.select(F.col("doc_id").cast("long")), worst_leaks, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        coalesce_zero("n_items").alias("n_items"),
        coalesce_zero("worst.coverage").alias("coverage"),
        "worst.item_id",
        "worst.tiles",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, with the item and matching spans."""
    leaks = find_leaks(
        read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flag_contaminated_documents(read_corpus(spark, data_dir), leaks)
