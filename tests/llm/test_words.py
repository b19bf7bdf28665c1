"""Tests for the array helpers against pure Python reference implementations on random input."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.llm.blocks import FAN_IN, BlockKeys, assign_blocks, with_corpus_counts
from devpulse.llm.overlaps import label_components, overlap_matrix
from devpulse.llm.ragged import Ragged, batch_slices
from devpulse.llm.tables import select_id_and_text
from devpulse.llm.words import (
    hash_normalized_words,
    factorize_words,
    shingles,
    split_words,
)
from tests.compare import collect_tuples
from tests.llm.texts import (
    documents,
    connected_component_labels,
    generate_words,
    shingle_set,
    make_docs_df,
    reference_split_words,
)

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\x00",
    " ",
    "abcdefgh",
    "x" * 31,
    " ",
    " ",
    "\n",
    "\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes = split_words(pa.array(["cut off", *texts], pa.string())[1:]).hashes
    assert hashes.sizes.tolist() == [len(reference_split_words(text)) for text in texts]
    words = [word for text in texts for word in reference_split_words(text)]
    hash_values = hashes.values.tolist()
    assert len(set(words)) == len(set(hash_values)) == len(set(zip(words, hash_values)))


@given(
    st.one_of(TEXTS, st.lists(st.text(st.characters(max_codepoint=0xA0)), max_size=6))
)
@settings(deadline=None, database=None)
def test_factorize_words_matches_split_words(texts):
    column = pa.chunked_array([["cut off", *texts[:2]], texts[2:]], pa.string())[1:]
    (hashes, indices), words = factorize_words(column), split_words(column).hashes
    assert len(hashes) == len(set(words.values.tolist()))
    assert hashes[indices.values].tolist() == words.values.tolist()
    assert indices.offsets.tolist() == words.offsets.tolist()


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed_sets = shingles(
        split_words(pa.array(texts, pa.string())).hashes, width
    ).distinct()
    reference_sets = [shingle_set(text, width) for text in texts]
    assert overlap_matrix(hashed_sets, hashed_sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_normalized_words_ignore_case_and_punctuation():
    words = hash_normalized_words(
        pa.array(["«Éclair», DON’T—stop!", "éclair don't stop"])
    )
    assert words[0].tolist() == words[1].tolist() and len(words[0]) == 4


def test_overlap_matrix_counts_frequent_and_rare_values():
    rng = np.random.default_rng(0)
    left, right = (
        [set(rng.zipf(1.2, 60).tolist()) for _ in range(n)] for n in (90, 70)
    )
    actual = overlap_matrix(
        *(Ragged.of([list(values) for values in side]) for side in (left, right))
    )
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
@settings(deadline=None, database=None)
def test_component_label_is_minimum_node_id(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    adjacency = [
        [x + y - node for x, y in edges if node in (x, y)] for node in range(20)
    ]
    assert label_components(src, dst, 20).tolist() == connected_component_labels(
        adjacency
    )


def test_batch_slices_split_all_rows_by_size():
    assert list(batch_slices(np.array([3, 0, 3, 20, 1, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batch_slices(np.array([], int), 5)) == []


def test_duplicate_texts_are_balanced_across_blocks(spark):
    blocks, num_blocks = assign_blocks(
        select_id_and_text(documents(spark, ["the same"] * 4000)), 16_000
    )
    sizes = [
        size for (size,) in collect_tuples(blocks.groupBy("block").count(), "count")
    ]
    assert len(sizes) == num_blocks > 8 and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_rows_are_balanced_without_data_loss(spark, doc_id):
    rows = [(doc_id, "the same")] * 2003 + [(i, "another") for i in range(2000)]
    docs = select_id_and_text(make_docs_df(spark, rows))
    blocks, num_blocks = assign_blocks(docs, 16_000)
    assignments = Counter(blocks.select("doc_id", "text", "block").collect())
    assert Counter(row[:2] for row in assignments.elements()) == Counter(rows)
    sizes = Counter(row["block"] for row in assignments.elements()).values()
    assert len(sizes) == num_blocks and max(sizes) < 1.5 * min(sizes)
    repartitioned_blocks, _ = assign_blocks(docs.repartition(5), 16_000)
    assert (
        Counter(repartitioned_blocks.select("doc_id", "text", "block").collect())
        == assignments
    )


@pytest.mark.parametrize("fan_in", [FAN_IN, 4])
@pytest.mark.parametrize("exact", [True, False])
def test_blocks_receive_corpus_wide_counts(spark, monkeypatch, exact, fan_in):
    monkeypatch.setattr("devpulse.llm.blocks.FAN_IN", fan_in)

    def extract_keys(block):
        words = split_words(block["text"]).hashes
        return BlockKeys(words.values, words)

    def build_result(block, words, counts):
        counts = words.like(counts.astype(int)).to_lists()
        return pa.table({"doc_id": block["doc_id"], "counts": counts})

    texts = [generate_words(seed, seed % 30, vocabulary=200) for seed in range(100)]
    docs = select_id_and_text(documents(spark, texts))
    schema = "doc_id long, counts array<long>"
    word_counts = Counter(word for text in texts for word in text)
    assert collect_tuples(
        with_corpus_counts(docs, extract_keys, build_result, schema, exact, 500)
    ) == [
        (doc_id, [word_counts[word] for word in text])
        for doc_id, text in enumerate(texts)
    ]
