"""Exact and near-duplicate paragraph removal across documents using MinHash LSH.

Each line is treated as a paragraph. Paragraphs whose MinHash signatures collide in a band are
verified by exact Jaccard similarity and clustered into connected components. Each component is
retained only in its first document.

Copied passages rarely align with line boundaries, so texts are also split into overlapping
excerpts at content-defined positions (winnowing; Schleimer, Wilkerson and Aiken, 2003). An excerpt
is handled as a paragraph with a single band, so it only matches exact duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.blocks import BLOCK_BYTES, BlockKeys, with_corpus_counts
from devpulse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, batch_slices
from devpulse.llm.similar_sets import (
    SET_SCHEMA,
    validate_similarity_percent,
    cluster_sets,
    doc_id_range,
    build_set_columns,
    materialize_sets,
)
from devpulse.llm.tables import eager_shuffle_cleanup, select_id_and_text, read_corpus
from devpulse.llm.words import (
    SLICE_BYTES,
    Words,
    hash_runs,
    mix64,
    shingles,
    split_words,
    hash_ngrams,
)
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize

_DOCUMENT_KEY = ["doc_id", "text_id"]
# A byte span is packed into a single integer: start * multiplier + end.
_SPAN_START_MULTIPLIER = 2**32
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Thresholds for detecting duplicate paragraphs and passages.

    Paragraphs with at least ``min_words`` words match when the Jaccard similarity of their
    ``width``-word shingles is at least ``percent``. A pair exactly at the threshold is detected
    with probability ``recall``. A verbatim duplicate passage of ``passage_words`` words is always
    detected regardless of position, but up to a fifth of that many words may remain at either end.
    """

    width: int = 5
    percent: int = 75
    recall: float = 0.995
    max_hashes: int = 64
    min_words: int = 25
    passage_words: int = 50

    @property
    def excerpt_words(self) -> int:
        """The excerpt length in words."""
        return self.passage_words - self.passage_words // 5


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the bands and rows per band that reach ``recall`` with the fewest false positives."""
    for rows in range(max_hashes, 0, -1):
        p_match = similarity**rows
        bands = (
            1
            if p_match >= recall
            else math.ceil(math.log1p(-recall) / math.log1p(-p_match))
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot find {recall} of the pairs at {similarity}"
    )


def compute_band_keys(sets: Ragged, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute a key for each band of each set's MinHash signature. Sets must be non-empty."""
    values = sets.values.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1)).astype(np.uint32) | 1
    )
    keys = np.empty((len(sets), num_bands), np.int64)
    for band, band_multipliers in enumerate(
        multipliers.reshape(num_bands, rows_per_band)
    ):
        key = np.full(len(sets), band << 32)
        for multiplier in band_multipliers:
            key = mix64(key ^ np.minimum.reduceat(values * multiplier, sets.starts))
        keys[:, band] = key
    return keys


def _winnow(hashes: Ragged, window: int) -> np.ndarray:
    """Return a mask of the hashes that are the minimum of some sliding window in their row."""
    count = len(hashes.values)
    sentinel = np.iinfo(np.int64).min
    padded = np.concatenate([hashes.values, np.full(window - 1, sentinel)])
    rolling_min = reduce(np.minimum, (padded[i : i + count] for i in range(window)))
    valid_starts = concat_ranges(
        hashes.starts, np.maximum(hashes.sizes - window + 1, 0)
    )
    minima = np.full(count + window - 1, sentinel)
    minima[valid_starts + window - 1] = rolling_min[valid_starts]
    return (
        reduce(np.maximum, (minima[i : i + count] for i in range(window)))
        == hashes.values
    )


class _TextSegments(NamedTuple):
    """A block's paragraphs and excerpts, with positions given as word offsets."""

    words: Words
    starts: np.ndarray
    sizes: np.ndarray
    shingles: Ragged
    bands: np.ndarray
    excerpt_starts: np.ndarray


def _segment_block(
    block: pa.Table, rules: ParagraphDedupConfig, banding: tuple[int, int]
) -> BlockKeys:
    words = split_words(pc.ascii_lower(block["text"]))
    lines = words.by_line()
    eligible_rows = np.flatnonzero(lines.sizes >= max(rules.min_words, 1))
    line_shingles = shingles(lines.take(eligible_rows), rules.width)
    band_keys = compute_band_keys(line_shingles, *banding)

    excerpts = hash_ngrams(words.hashes, rules.excerpt_words)
    is_fingerprint = _winnow(excerpts, rules.passage_words - rules.excerpt_words + 1)
    starts = concat_ranges(words.hashes.starts, excerpts.sizes)[is_fingerprint]
    segments = _TextSegments(
        words,
        lines.starts[eligible_rows],
        lines.sizes[eligible_rows],
        line_shingles,
        band_keys,
        starts,
    )
    return BlockKeys(
        np.concatenate([band_keys.ravel(), excerpts.values[is_fingerprint]]), segments
    )


def _locate_spans(
    block: pa.Table, words: Words, starts: np.ndarray, sizes: np.ndarray | int
) -> dict:
    """Map word ranges to document keys and byte spans, including one trailing whitespace byte."""
    rows = np.searchsorted(words.hashes.offsets, starts, side="right") - 1
    text_start = words.text.starts[rows]
    text_length = words.text.sizes[rows] - 1
    end = np.minimum(words.ends[starts + sizes - 1] + 1 - text_start, text_length)
    doc_keys = {name: block[name].take(rows) for name in _DOCUMENT_KEY}
    return doc_keys | {
        "span": (words.starts[starts] - text_start) * _SPAN_START_MULTIPLIER + end
    }


def _get_candidate_segments(
    block: pa.Table,
    units: _TextSegments,
    counts: np.ndarray,
    rules: ParagraphDedupConfig,
) -> pa.Table:
    """Return the paragraphs and excerpts that share a band key with another segment."""
    collides = (counts[: units.bands.size] > 1).reshape(units.bands.shape)
    rows = np.flatnonzero(collides.any(axis=1))
    sets = units.shingles.take(rows).distinct()
    keys = Ragged(units.bands[collides], sizes_to_offsets(collides[rows].sum(axis=1)))
    paragraphs = _locate_spans(
        block, units.words, units.starts[rows], units.sizes[rows]
    )
    paragraphs |= build_set_columns(
        sets, sets, keys, np.repeat(sets.sizes, keys.sizes), rules.percent
    )

    starts = units.excerpt_starts[counts[units.bands.size :] > 1]
    half = rules.excerpt_words // 2
    half_sizes = np.array([half, rules.excerpt_words - half])
    half_hashes = hash_runs(
        units.words.hashes.values, starts[:, None] + [0, half], half_sizes
    )
    excerpts = _locate_spans(block, units.words, starts, rules.excerpt_words)
    excerpts["digest"] = Ragged(
        half_hashes.ravel(), 2 * np.arange(len(starts) + 1)
    ).to_bytes()
    return pa.concat_tables(
        [pa.table(paragraphs), pa.table(excerpts)], promote_options="default"
    )


def _find_duplicate_spans(
    docs: DataFrame, rules: ParagraphDedupConfig, block_bytes: int
) -> DataFrame:
    """Find the paragraphs and excerpts whose component covers multiple documents.

    Each row is a ``span`` of the text identified by ``doc_id`` and ``text_id``. ``kept`` is true
    if no document in the component has a lower id.
    """
    validate_similarity_percent(rules.percent)
    banding = tune_bands(rules.percent / 100, rules.recall, rules.max_hashes)
    segments = materialize_sets(
        with_corpus_counts(
            docs,
            partial(_segment_block, rules=rules, banding=banding),
            partial(_get_candidate_segments, rules=rules),
            f"doc_id long, text_id long, span long, {SET_SCHEMA}",
            exact=False,
            block_bytes=block_bytes,
        )
    )
    excerpts = segments.where(F.isnull("group")).groupBy("digest").agg(*doc_id_range())
    components = cluster_sets(segments, rules.percent, count_links=False).unionByName(
        excerpts
    )
    spans = segments.select(*_DOCUMENT_KEY, "span", "digest")
    return (
        lookup_join(spans, components.where("first_doc < last_doc"), ["digest"])
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .select(*_DOCUMENT_KEY, "span", "kept")
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove byte spans and return the remaining text and the merged spans as character offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    merged = zip(
        starts[np.append(True, is_gap)].tolist(), ends[np.append(is_gap, True)].tolist()
    )
    parts, spans, byte_pos, char_pos = [], [], 0, 0
    for start, end in merged:
        parts.append(text[byte_pos:start].decode())
        char_start = char_pos + len(parts[-1])
        byte_pos = end
        char_pos = char_start + len(text[start:end].decode())
        spans.append((char_start, char_pos))
    return "".join(parts) + text[byte_pos:].decode(), spans


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for rows in batch_slices(
            pc.binary_length(input_batch["text"]).to_numpy(), SLICE_BYTES
        ):
            batch = input_batch[rows]
            has_spans = pc.fill_null(
                pc.greater(pc.list_value_length(batch["cuts"]), 0), False
            )
            texts, removed = [], [[]] * len(batch)
            for row in pc.indices_nonzero(has_spans).to_pylist():
                starts, ends = np.divmod(
                    batch["cuts"][row].values.to_numpy(), _SPAN_START_MULTIPLIER
                )
                text, removed[row] = _remove_spans(
                    batch["text"][row].as_buffer().to_pybytes(), starts, ends
                )
                texts.append(text)
            deduped = pc.replace_with_mask(
                batch["text"], has_spans, pa.array(texts, batch["text"].type)
            )
            result = batch.select(["doc_id", "has_repeats"]).append_column(
                "text", deduped
            )
            yield result.append_column(
                "removed", pa.array(removed, pa.list_(_SPAN_TYPE))
            )


def deduplicate_paragraphs(
    docs: DataFrame,
    rules: ParagraphDedupConfig = ParagraphDedupConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove paragraphs and passages that also appear in a document with a lower id.

    Returns one row per input row with ``doc_id``, ``has_repeats`` (whether it shares content with
    another document), the ``removed`` character spans (zero-based, end-exclusive), their total
    length ``removed_chars`` and the remaining ``text``. Matching is ASCII case-insensitive.

    Null text is treated as empty. Rows with the same id are treated as one document, and content
    duplicated only within a document is preserved. A row with a null id never retains content
    shared by multiple documents. Other columns are ignored, and empty input gives empty output.
    """
    docs = select_id_and_text(docs, F.xxhash64("text").alias("text_id"))
    span_to_remove = F.when(~F.col("kept"), F.col("span"))
    with eager_shuffle_cleanup(docs.sparkSession):
        duplicates = _find_duplicate_spans(docs, rules, block_bytes)
        removals = materialize(
            duplicates.groupBy(*_DOCUMENT_KEY).agg(
                F.collect_set(span_to_remove).alias("cuts")
            )
        )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        lookup_join(docs, removals, _DOCUMENT_KEY, "left")
        .select("doc_id", F.isnotnull("cuts").alias("has_repeats"), "text", "cuts")
        .mapInArrow(
            _remove_spans_from_batches,
            "doc_id long, has_repeats boolean, text string, "
            "removed array<struct<start: long, end: long>>",
        )
        .select(
            "doc_id",
            "has_repeats",
            removed_chars.alias("removed_chars"),
            "removed",
            "text",
        )
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, with paragraphs and passages seen in an earlier document removed."""
    return deduplicate_paragraphs(read_corpus(spark, data_dir))
