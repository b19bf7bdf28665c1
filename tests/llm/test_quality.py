"""Tests for quality filtering: metrics, policies and rule ablations."""

from __future__ import annotations

from collections import Counter

import pytest

from devpulse.llm import quality
from devpulse.llm.quality import (
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    compute_rule_ablations,
)
from devpulse.session import materialize
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_docs_df,
    reference_split_words,
)

GOOD_TEXT = " ".join(
    word.translate(str.maketrans("0123456789", "abcdefghij"))
    for word in generate_words(0, 40)
)

# Synthetic texts, each paired with the rules it fails.
CASES = [
    (f"{GOOD_TEXT}.", []),
    ("Far too short.", ["too_short"]),
    (f"{GOOD_TEXT} {GOOD_TEXT}.", ["repeated_phrases"]),
    (GOOD_TEXT.replace(" ", "## ") + ".", ["symbols"]),
    (GOOD_TEXT.upper().replace(" ", "## ") + "!", ["symbols", "shouting"]),
    (" ".join(generate_words(0, 40)) + ".", ["mostly_digits"]),
    (" ".join("abcdefghijklmnopqrstuvwxyz") + ".", ["odd_word_length"]),
    (f"Menu.\n{GOOD_TEXT}.\nMenu.", ["duplicate_lines"]),
    (GOOD_TEXT, ["unfinished_lines"]),
]


def reference_quality_metrics(text: str | None) -> tuple:
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        compute_quality_metrics(documents(spark, [text for text, _ in CASES]))
    )


def test_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na \nA\n\n\n \n \na\r\na",
        "x " * 8,
        "x " * 9,
        "<a|b> 100% & $5 #1 *",
        *(" ".join(generate_words(seed, 60, vocabulary=2)) for seed in range(20)),
        "\n".join(generate_words(1, 300_000, vocabulary=6)),
    ]
    actual = collect_tuples(
        compute_quality_metrics(documents(spark, texts)),
        "doc_id",
        *quality.METRIC_COLUMNS[:5],
    )
    assert actual == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_rules_fail_only_beyond_their_thresholds(spark):
    words = GOOD_TEXT.split()
    repetitive_doc = (
        words[:12] + [f"other{word}" for word in words + words[::-1]][:56] + words[:12]
    )
    docs = documents(
        spark,
        [
            words[:19],
            words[:20],
            repetitive_doc,
            repetitive_doc[:12] + repetitive_doc[13:],
        ],
    )
    actual = collect_tuples(
        apply_policy(compute_quality_metrics(docs), 1), "doc_id", "kept"
    )
    assert actual == [(0, False), (1, True), (2, True), (3, False)]


@pytest.mark.parametrize("version", quality.POLICIES)
def test_policy_applies_only_its_own_rules_to_stored_metrics(ledger, version):
    expected_reasons = [
        [rule for rule in failed_rules if rule in quality.POLICIES[version]]
        for _, failed_rules in CASES
    ]
    assert collect_tuples(
        apply_policy(ledger, version), "doc_id", "kept", "reasons"
    ) == [
        (doc_id, not reasons, reasons)
        for doc_id, reasons in enumerate(expected_reasons)
    ]


def test_ablations_count_documents_decided_by_a_single_rule(ledger):
    ablations = collect_by_key(compute_rule_ablations(ledger), "rule")
    stats = {
        name: (r["enforced"], r["failing"], r["decisive"])
        for name, r in ablations.items()
    }
    assert stats["symbols"] == (True, 2, 1) and stats["shouting"] == (True, 1, 0)
    assert stats["duplicate_lines"] == (False, 1, 1) and stats["too_long"] == (
        False,
        0,
        0,
    )
    assert ablations["too_short"]["decisive_words"] == 3
    policy_counts = collect_tuples(
        compare_policies(ledger), "policy", "kept", "rejected"
    )
    assert policy_counts == [(1, 7, 2), (2, 3, 6), (3, 1, 8)]


def test_filter_computes_metrics_once_and_preserves_passing_rows(spark):
    docs = make_docs_df(
        spark, [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, GOOD_TEXT), (2, None)]
    )
    filtered_df = quality.filter_by_quality(docs)
    assert collect_tuples(filtered_df) == collect_tuples(docs.where("text IS NOT NULL"))
    assert get_physical_plan(filtered_df).count(
        "describe_texts("
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_empty_input_returns_no_rows(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert metrics_df.isEmpty() and compute_rule_ablations(metrics_df).isEmpty()


def test_sample_data_matches_reference_sql_and_labels(spark, sample_dir, corpus_sql):
    quality_df = materialize(quality.document_quality(spark, sample_dir))
    expected = corpus_sql("base_quality_measures")
    assert_same_rows(quality_df.select(*expected[0]), expected)
    labelled_df = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    verdicts = collect_tuples(labelled_df.where("NOT base_failed"), "kept", "quality")
    assert sum(predicted == label for predicted, label in verdicts) >= 0.98 * len(
        verdicts
    )
