"""Pack documents into sequences of token ids using best-fit decreasing (Ding et al., 2024).

Concatenating all documents and splitting at sequence boundaries would truncate many of them.
Instead, only documents longer than a sequence are split, and the rest are packed whole. Documents
are partitioned into evenly sized shards, each packed by one task. With thousands of documents per
shard, padding stays well below one percent.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from devpulse.llm.blocks import assign_blocks
from devpulse.llm.memory import release_memory
from devpulse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from devpulse.llm.subwords import Vocabulary
from devpulse.llm.tables import select_id_and_text, read_corpus

SEQUENCE_LENGTH = 2048
SHARD_BYTES = 8 * 2**20

SEQUENCE_SCHEMA = (
    "shard long, sequence long, n_tokens long, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class FreeSpaceTree:
    """Segment tree that indexes partially filled sequences by their free space.

    There is one leaf per amount of free space, and each node stores the largest amount that any
    sequence in its subtree has. The best fit is found in a single root-to-leaf traversal.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def add(self, sequence: int, free_space: int) -> None:
        """Insert ``sequence`` with its remaining ``free_space``."""
        self._sequences[free_space].append(sequence)
        self._update(free_space)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best fit for ``size`` as ``(sequence, free_space)``, or None if nothing fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        sequence = self._sequences[free_space].pop()
        self._update(free_space)
        return sequence, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        largest = self._largest
        largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            largest[node] = max(largest[2 * node], largest[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> Ragged:
    """Bin-pack segments; return each sequence's indices into ``sizes``. Ties keep input order."""
    tree, sequences = FreeSpaceTree(capacity), []
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, free_space = tree.take(size) or (len(sequences), capacity)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(segment)
        if free_space > size:
            tree.add(sequence, free_space - size)
    return Ragged.of(sequences)


def _pack_shard(shard: pa.Table, vocabulary: Vocabulary, length: int) -> pa.Table:
    release_memory()
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = vocabulary.encode(shard["text"])
    segment_counts = -(-ids.sizes // length)
    doc_idx = np.repeat(np.arange(len(ids)), segment_counts)
    doc_offsets = concat_ranges(np.zeros_like(segment_counts), segment_counts) * length
    sizes = np.minimum(ids.sizes[doc_idx] - doc_offsets, length)

    layout = best_fit_decreasing(sizes, length)
    doc_idx = doc_idx[layout.values]
    doc_offsets = doc_offsets[layout.values]
    sizes = sizes[layout.values]
    n_tokens = layout.sum(sizes)
    ends = np.cumsum(sizes) - sizes_to_offsets(n_tokens)[layout.owners]

    tokens = np.full((len(layout), length), vocabulary.end_id, vocabulary.dtype)
    position_range = np.arange(length, dtype="<u2" if length <= 2**16 else "<u4")
    positions = np.zeros(tokens.shape, position_range.dtype)
    segments = np.column_stack(
        [layout.owners, ends, sizes, ids.starts[doc_idx] + doc_offsets]
    )
    for row, end, count, src_start in segments.tolist():
        tokens[row, end - count : end] = ids.values[src_start : src_start + count]
        positions[row, end - count : end] = position_range[:count]

    rows = np.arange(len(layout) + 1)
    boundaries = Ragged(
        np.insert(ends, layout.starts, 0).astype(np.int32), layout.offsets + rows
    )
    doc_ids = shard["doc_id"].combine_chunks().take(doc_idx)
    return pa.table(
        {
            "shard": pa.repeat(shard["block"][0], len(layout)),
            "sequence": rows[:-1],
            "n_tokens": n_tokens,
            "input_ids": Ragged(tokens.ravel(), rows * length).to_bytes(),
            "position_ids": Ragged(positions.ravel(), rows * length).to_bytes(),
            "cu_seqlens": boundaries.to_lists(),
            "doc_ids": pa.ListArray.from_arrays(
                layout.offsets.astype(np.int32), doc_ids
            ),
            "doc_offsets": layout.like(doc_offsets).to_lists(),
        }
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each row's text, append the end id and pack it into sequences of ``length``.

    Each output row is one ``sequence`` of a ``shard``. ``input_ids`` and ``position_ids`` each hold
    ``length`` little-endian uint16 values, or uint32 where needed. After ``n_tokens`` they are
    padded with the end id and zero, respectively. Positions restart in each segment, and
    ``cu_seqlens`` holds the segment boundaries from zero to ``n_tokens``. ``doc_ids`` and
    ``doc_offsets`` record each segment's source document and offset, so packing is lossless.

    Null or empty text encodes to just the end id. Duplicate rows and rows with a null id are packed
    normally. Equal-sized segments are placed in document id order, so the result does not depend on
    input order. Other columns are ignored. Empty input yields an empty result.
    """
    if length < 1:
        raise ValueError(f"A sequence must hold a token at least, not {length}")
    shards, _ = assign_blocks(select_id_and_text(docs), shard_bytes)
    by_shard = shards.groupBy("block")
    return by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, vocabulary, length), SEQUENCE_SCHEMA
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write ``sequences`` to a new Parquet directory, keeping shards whole, and read them back."""
    sequences.write.parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, length: int = SEQUENCE_LENGTH
) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a matrix for training, one row per sequence."""
    itemsize = len(column[0].as_py()) // length if len(column) else 2
    return Ragged.from_bytes(column, f"<u{itemsize}").values.reshape(
        len(column), length
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Return all documents as packed token sequences, also writing them to ``out_dir`` if given."""
    sequences = pack_sequences(read_corpus(spark, data_dir), Vocabulary(vocabulary))
    return write_sequences(sequences, out_dir) if out_dir else sequences
