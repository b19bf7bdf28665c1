"""Tests for the grouped prefix-filter Jaccard join against an all-pairs reference."""

from __future__ import annotations

import pytest

from devpulse.llm import similar_sets
from devpulse.llm.jaccard_join import jaccard_join, near_duplicate_documents
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    connected_component_labels,
    find_similar_sets,
    generate_words,
    shingle_set,
    make_docs_df,
)


def make_mixed_texts() -> list[str | None]:
    base = generate_words(1, 90)
    chain = generate_words(2, 300)
    footer = generate_words(3, 40)
    long_doc = generate_words(4, 30_000)
    word_lists = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(120)),
        *(chain[start : start + 100] for start in range(190, -1, -10)),
        *(generate_words(seed, seed % 25) + footer for seed in range(100, 160)),
        *(generate_words(seed, 12, vocabulary=2) for seed in range(200, 260)),
        # One pair exactly at the threshold (30 of 40 shingles shared), and one a shingle below it.
        *(generate_words(5, 44)[:length] for length in (34, 44)),
        *(generate_words(6, 44)[:length] for length in (33, 44)),
        long_doc,
        apply_random_edits(long_doc, 0, 100),
    ]
    return [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "tile_sets, width, percent", [(1024, 5, 75), (16, 5, 75), (40, 2, 50)]
)
def test_links_and_components_match_all_pairs_reference(
    spark, monkeypatch, tile_sets, width, percent
):
    monkeypatch.setattr(similar_sets, "TILE_SETS", tile_sets)
    texts = make_mixed_texts()
    shingle_sets = [shingle_set(text, width) for text in texts]
    neighbors = find_similar_sets(shingle_sets, percent)
    expected = zip(
        range(len(texts)),
        map(len, shingle_sets),
        connected_component_labels(neighbors),
        map(len, neighbors),
    )
    joined_df = jaccard_join(
        documents(spark, texts), width, percent, block_bytes=50_000
    )
    assert collect_tuples(joined_df) == list(expected)


def test_two_pass_join_on_large_groups_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE_SETS", 2)
    monkeypatch.setattr(similar_sets, "HUGE_TILES", 1)
    texts = make_mixed_texts()
    joined_df = jaccard_join(documents(spark, texts), count_links=False)
    expected = connected_component_labels(
        find_similar_sets([shingle_set(text) for text in texts])
    )
    assert collect_tuples(joined_df.drop("n_shingles")) == list(enumerate(expected))


def test_large_near_duplicate_group_has_few_candidates_per_document(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE_SETS", 16)
    monkeypatch.setattr(similar_sets, "HUGE_TILES", 1)
    candidate_dfs = []
    original_fn = similar_sets._meetings
    monkeypatch.setattr(
        similar_sets,
        "_meetings",
        lambda p: candidate_dfs.append(original_fn(p)) or candidate_dfs[-1],
    )
    texts = [
        apply_random_edits(generate_words(0, 200), seed, 2) for seed in range(2000)
    ]
    joined_df = jaccard_join(documents(spark, texts), count_links=False)
    assert collect_tuples(joined_df, "component_id") == [(0,)] * 2000
    assert sum(df.count() for df in candidate_dfs) < 15 * 2000


def test_links_templated_pages_without_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "_verify", None)
    joined_df = jaccard_join(
        documents(spark, [[*generate_words(0, 50), f"page{n}"] for n in range(3000)])
    )
    assert collect_tuples(joined_df, "component_id", "n_links") == [(0, 2999)] * 3000


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, "d"), (0, "C")]
    assert collect_tuples(jaccard_join(make_docs_df(spark, rows))) == [
        (None, 1, None, 0),
        (None, 1, 1, 2),
        (0, 1, 0, 1),
        (1, 1, 0, 1),
        (1, 1, 1, 2),
        (1, 1, 1, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join(documents(spark, []), percent=0)


def test_sample_matches_reference_sql(spark, sample_dir, corpus_sql):
    expected = corpus_sql("near_duplicate_documents")
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)


def test_links_duplicate_rows_across_blocks(spark):
    text = " ".join(generate_words(0, 60))
    rows = [(5, text)] * 300 + [
        (3, f"{text} more"),
        (9, " ".join(generate_words(1, 60))),
    ]
    joined_df = jaccard_join(make_docs_df(spark, rows), block_bytes=10_000)
    assert collect_tuples(joined_df) == [
        (3, 57, 3, 300),
        *[(5, 56, 3, 300)] * 300,
        (9, 56, 9, 0),
    ]
