"""Tests for paragraph deduplication: LSH banding, clustering and output text."""

from __future__ import annotations

import numpy as np
import pytest

from devpulse.llm import similar_sets
from devpulse.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    compute_band_keys,
    deduplicate_paragraphs,
    tune_bands,
)
from devpulse.llm.ragged import Ragged
from tests.compare import collect_by_key, collect_tuples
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


@pytest.mark.parametrize("shared, least, most", [(60, 0.99, 1), (12, 0, 0.01)])
def test_tuned_bands_have_high_recall_and_few_false_positives(shared, least, most):
    bands, rows = tune_bands(0.75, 0.995, 64)
    assert bands * rows <= 64 and 1 - (1 - 0.75**rows) ** bands >= 0.995
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 140 - shared))
    left, right = (
        compute_band_keys(Ragged.of(s), bands, rows)
        for s in (tokens[:, :70], tokens[:, -70:])
    )
    assert least <= (left == right).any(axis=1).mean() <= most


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="hashes"):
        tune_bands(0.1, 0.999, 4)


def test_keeps_each_duplicate_cluster_only_in_its_first_document(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE_SETS", 16)
    lines = [
        " ".join(apply_random_edits(generate_words(seed % 7, 60), seed, seed % 4))
        for seed in range(150)
    ]
    cluster_labels = connected_component_labels(
        find_similar_sets([shingle_set(line) for line in lines])
    )
    texts = [
        "\n".join([*lines[start : start + 3], "Short footer"])
        for start in range(0, 150, 3)
    ]
    config = ParagraphDedupConfig(recall=0.999999, max_hashes=128, passage_words=1000)

    expected_lines = [[] for _ in texts]
    for i, line in enumerate(lines):
        if cluster_labels[i] // 3 == i // 3:
            expected_lines[i // 3].append(line)
    result = deduplicate_paragraphs(documents(spark, texts), config, block_bytes=10_000)
    assert 7 < sum(map(len, expected_lines)) < 100
    assert collect_tuples(result, "doc_id", "text") == [
        (doc_id, "\n".join([*doc_lines, "Short footer"]))
        for doc_id, doc_lines in enumerate(expected_lines)
    ]


def test_removes_duplicate_inline_passage_and_preserves_other_texts(spark):
    passage = [f"é{word}" for word in generate_words(0, 50)]
    short_passage = generate_words(1, 39)
    with_passage = [
        generate_words(seed, seed) + passage + generate_words(seed + 50, 30)
        for seed in range(20, 50)
    ]
    with_short_passage = [
        generate_words(seed, 40) + short_passage + generate_words(seed + 50, 40)
        for seed in range(100, 110)
    ]
    texts = [
        *map(" ".join, with_passage + with_short_passage),
        " ".join(generate_words(2, 100_000)),
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_key(deduplicate_paragraphs(documents(spark, texts)), "doc_id")

    for doc_id, text in enumerate(texts):
        row = result[doc_id]
        assert row["has_repeats"] == (doc_id < len(with_passage))
        if not 0 < doc_id < len(with_passage):
            assert (row["text"], row["removed"], row["removed_chars"]) == (
                text or "",
                [],
                0,
            )
            continue
        (span,) = row["removed"]
        removed = text[span["start"] : span["end"]]
        assert len(removed.split()) >= 40 and removed.strip() in " ".join(passage)
        assert (row["text"], row["removed_chars"]) == (
            text.replace(removed, ""),
            len(removed),
        )


def test_keeps_duplicates_within_a_doc_id_and_ranks_null_ids_last(spark):
    repeated_text, shared_text = (" ".join(generate_words(seed, 30)) for seed in (1, 2))
    rows = [
        (1, f"{repeated_text}\n{repeated_text}"),
        (1, f"{repeated_text}\n{repeated_text}"),
        (2, shared_text),
        (3, shared_text),
        (None, shared_text),
    ]
    assert collect_tuples(
        deduplicate_paragraphs(make_docs_df(spark, rows)), "doc_id", "text"
    ) == [
        (None, ""),
        *rows[:3],
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_paragraphs(documents(spark, [])).isEmpty()
