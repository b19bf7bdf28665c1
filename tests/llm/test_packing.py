"""Tests for token encoding and sequence packing, using reference implementations and round trips."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_sequences,
    packed_documents,
)
from devpulse.llm.subwords import DEFAULT_VOCABULARY, SPLIT_PATTERN
from tests.compare import read_table_rows, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words, make_docs_df

TEXT_FRAGMENTS = [
    "the",
    "É",
    "'s",
    "12",
    ".",
    " ",
    " ",
    "\n",
    " ",
    " ",
    "—",
    "\x1c",
    "\x85",
    "日",
]


@pytest.fixture(scope="module")
def tokenizer():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_sequences(table: pa.Table, vocabulary, seq_len: int) -> dict[int, str]:
    """Validate the layout of packed sequences and return the decoded texts by document ID."""
    tokens, positions = (
        as_matrix(table[name], seq_len) for name in ("input_ids", "position_ids")
    )
    chunks_by_doc = defaultdict(dict)
    for row, ids, position_ids in zip(table.to_pylist(), tokens, positions):
        n_tokens = row["n_tokens"]
        assert (
            row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == n_tokens <= seq_len
        )
        assert (ids[n_tokens:] == vocabulary.end_id).all() and not position_ids[
            n_tokens:
        ].any()
        segments = zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
        for doc_id, offset, (start, end) in segments:
            assert position_ids[start:end].tolist() == list(range(end - start))
            assert offset % seq_len == 0 and offset not in chunks_by_doc[doc_id]
            chunks_by_doc[doc_id][offset] = ids[start:end]
    tokens_by_doc = {
        doc_id: np.concatenate([chunks[offset] for offset in sorted(chunks)])
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert all(ids[-1] == vocabulary.end_id for ids in tokens_by_doc.values())
    return {doc_id: vocabulary.decode(ids) for doc_id, ids in tokens_by_doc.items()}


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
@settings(deadline=None, database=None, max_examples=400)
def test_piecewise_encoding_matches_tiktoken(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[row].tolist() for row in range(len(ids))] == [
        [*tokenizer.encode_ordinary(text), vocabulary.end_id] for text in texts
    ]


@given(st.integers(1, 40), st.lists(st.integers(0, 1000), max_size=60))
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_linear_search(capacity, raw_sizes):
    sizes = np.array(raw_sizes, int) % capacity + 1
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= size), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(bins.values) == list(range(len(sizes)))
    assert sorted(capacity - bins.sum(sizes[bins.values])) == sorted(free_space)


def test_edge_case_and_long_texts_round_trip_in_any_row_order(spark, vocabulary):
    exact_fit_text = " the" * 63
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        exact_fit_text + " the",
        " " * 50_000,
        " ".join(generate_words(0, 50_000)),
    ]
    docs = documents(spark, texts)
    packed = pack_sequences(docs, vocabulary, 64, shard_bytes=2**20)
    assert unpack_sequences(packed.toArrow(), vocabulary, 64) == dict(
        enumerate(t or "" for t in texts)
    )
    reordered = pack_sequences(
        docs.orderBy("text").repartition(3), vocabulary, 64, 2**20
    )
    assert collect_tuples(reordered) == collect_tuples(packed)


def test_packs_duplicate_rows_and_null_ids(spark, vocabulary):
    packed = pack_sequences(
        make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), vocabulary, 8
    )
    assert collect_tuples(packed, "doc_ids", "cu_seqlens") == [
        ([1, 1, None], [0, 3, 6, 7])
    ]
    assert pack_sequences(documents(spark, []), vocabulary).isEmpty()


def test_sample_data_round_trips_with_minimal_padding(
    spark, sample_dir, tmp_path, vocabulary
):
    packed_documents(spark, sample_dir, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert unpack_sequences(table, vocabulary, 2048) == texts
    assert np.mean(table["n_tokens"]) > 0.98 * 2048
