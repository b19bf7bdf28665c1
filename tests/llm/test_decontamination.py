"""Tests for greedy string tiling and the contamination join against brute-force references."""

from __future__ import annotations

import math
import random
import re
from itertools import takewhile
from operator import eq

from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.llm import decontamination
from devpulse.llm.decontamination import (
    benchmark_contamination,
    find_leaks,
    flag_contaminated_documents,
)
from devpulse.llm.tiling import greedy_string_tiling
from tests.builders import make_df
from tests.compare import collect_dicts, read_table_rows, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
    make_docs_df,
)

TOKENS = st.lists(st.integers(0, 2), max_size=45)


def reference_greedy_tiling(
    item: list, doc: list, min_match_length: int
) -> list[tuple]:
    """Compute tiles by brute force, repeatedly marking the longest unmarked match."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                size = sum(takewhile(bool, map(eq, item[i:], doc[j:])))
                best = (i, j, size) if size > best[2] else best
        i, j, size = best
        if size < min_match_length:
            return tiles
        tiles.append(best)
        item[i : i + size], doc[j : j + size] = ["item mark"] * size, [
            "document mark"
        ] * size


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "item_id long, text string", list(rows))
    )


@given(TOKENS, TOKENS, TOKENS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_rolling_hash_tiling_matches_reference(
    shared, item_prefix, doc_suffix, min_length
):
    item = item_prefix + shared
    doc = shared + doc_suffix
    assert greedy_string_tiling(
        item, dict(enumerate(doc)), min_length
    ) == reference_greedy_tiling(item, doc, min_length)


def test_leaks_match_all_pairs_tiling_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 256)
    rng = random.Random(0)
    prompt = generate_words(99, 12)
    items = [prompt + generate_words(seed, 4 + 3 * seed) for seed in range(8)]
    items += [generate_words(seed, 24, vocabulary=2) for seed in (20, 21)] + [
        generate_words(22, 5)
    ]

    def sample_item_chunks(seed: int) -> list[str]:
        item = items[seed % len(items)]
        size = rng.randint(3, 9)
        chunks = [item[start : start + size] for start in range(0, len(item), size)]
        sampled = rng.sample(chunks, rng.randint(1, len(chunks)))
        return [
            word for chunk in sampled for word in chunk + ["filler"] * rng.randint(0, 1)
        ]

    texts = [sample_item_chunks(seed) for seed in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_greedy_tiling(item, text, 4)
            covered = sum(size for *_, size in tiles)
            if covered >= max(math.ceil(len(item) / 2), min(len(item), 8)):
                expected.append((doc_id, item_id, covered / len(item), tiles))

    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    actual = [
        (*row[:3], [tuple(tile) for tile in row.tiles]) for row in leaks_df.collect()
    ]
    assert len(expected) > 20 and sorted(actual) == expected


def test_detects_reordered_passage_among_edge_case_rows(spark):
    words = generate_words(0, 30)
    reordered = ", ".join(words[20:] + words[10:20] + words[:10]).upper()
    long_text = " ".join(generate_words(1, 200_000) + words)
    rows = [
        (None, reordered),
        (-1, reordered),
        (-1, reordered),
        (-2, long_text),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    items = [
        (7, " ".join(words)),
        (5, " ".join(words)),
        (None, None),
        (8, ""),
        (9, "one"),
    ]
    docs_df = make_docs_df(spark, rows)
    flagged_df = flag_contaminated_documents(
        docs_df, find_leaks(docs_df, make_benchmark_df(spark, items))
    )
    assert collect_tuples(flagged_df.drop("tiles")) == [
        *((doc_id, True, 1, 1.0, 5) for doc_id in (None, -2, -1, -1)),
        *((doc_id, False, 0, 0.0, None) for doc_id in range(len(EDGE_CASE_TEXTS))),
    ]


def test_empty_inputs_return_no_leaks(spark):
    text = " ".join(generate_words(0, 30))
    assert find_leaks(
        documents(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
    assert find_leaks(documents(spark, [text]), make_benchmark_df(spark, [])).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = [normalize_text(row) for row in read_table_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = collect_dicts(benchmark_contamination(spark, sample_dir))
    flagged_ids = {row["doc_id"] for row in result if row["contaminated"]}
    assert len(result) == len(texts) and exact_match_ids <= flagged_ids
    assert 0 < len(flagged_ids) <= 1.1 * len(exact_match_ids)
