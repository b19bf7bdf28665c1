"""Near-duplicate detection with a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

Each document's shingles are sorted by ascending corpus frequency. Two documents can only be
similar if their prefixes in that order share a shingle. Boilerplate sorts last, so it generates no
candidate pairs, and most documents are pruned because their prefix shingles occur nowhere else. The
rest are grouped by prefix and size; pairs of groups are filtered, and the members of the remaining
pairs are verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm.blocks import BLOCK_BYTES, BlockKeys, with_corpus_counts
from devpulse.llm.memory import release_memory
from devpulse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from devpulse.llm.similar_sets import (
    SET_SCHEMA,
    validate_similarity_percent,
    cluster_sets,
    build_set_columns,
    materialize_sets,
)
from devpulse.llm.tables import eager_shuffle_cleanup, select_id_and_text, read_corpus
from devpulse.llm.words import shingles, split_words
from devpulse.operators.joins import lookup_join


def _build_shingle_sets(block: pa.Table, width: int) -> BlockKeys:
    release_memory()
    sets = shingles(split_words(pc.ascii_lower(block["text"])).hashes, width).distinct()
    return BlockKeys(sets.values, sets)


def _build_prefix_keys(
    block: pa.Table, sets: Ragged, frequencies: np.ndarray, percent: int
) -> pa.Table:
    """Return each document's shingle set, with the shared shingles of its prefix as join keys."""
    min_overlap = -(-sets.sizes * percent // 100)
    shared_counts = sets.count(frequencies > 1)
    # Shingles unique to a document sort first and count toward its prefix length.
    prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)

    is_candidate = (frequencies > 1) & (prefix_lengths > 0)[sets.owners]
    tokens = sets.where(is_candidate)
    sorted_tokens = tokens.values[
        np.lexsort([frequencies[is_candidate], tokens.owners])
    ]
    positions = concat_ranges(tokens.starts, prefix_lengths)
    keys = Ragged(sorted_tokens[positions], sizes_to_offsets(prefix_lengths))
    remaining = np.repeat(tokens.offsets[1:], prefix_lengths) - positions
    columns = build_set_columns(sets, tokens, keys, remaining, percent)
    return pa.table({"doc_id": block["doc_id"], **columns})


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is an n-gram of ``width`` words, with ASCII letters lowercased. A shorter text is a
    single shingle, and a null or blank text has no shingles and is never linked.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its
    connected component). ``count_links`` adds ``n_links``, the number of directly linked rows.
    Disabling it gives the same components, and is far cheaper for huge groups of near duplicates.

    Duplicate rows are kept and linked like any other copies. A null id never labels a component
    that has a non-null id. Other columns are ignored, and an empty input gives an empty result.
    """
    validate_similarity_percent(percent)
    with eager_shuffle_cleanup(docs.sparkSession):
        sets = materialize_sets(
            with_corpus_counts(
                select_id_and_text(docs),
                partial(_build_shingle_sets, width=width),
                partial(_build_prefix_keys, percent=percent),
                f"doc_id long, {SET_SCHEMA}",
                exact=False,
                block_bytes=block_bytes,
            )
        )
        clusters = cluster_sets(sets, percent, count_links)

    sets = sets.select("doc_id", "size", "digest")
    clustered = lookup_join(sets.where(F.isnotnull("digest")), clusters, ["digest"])
    return clustered.unionByName(
        sets.where(F.isnull("digest")), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first_doc", "doc_id").alias("component_id"),
        *([coalesce_zero("links").alias("n_links")] if count_links else []),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct links."""
    return jaccard_join(read_corpus(spark, data_dir))
