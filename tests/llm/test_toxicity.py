"""Tests for the Kneser-Ney toxicity classifier: normalization, held-out accuracy and leakage."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from devpulse.llm.kneser_ney import predict_probabilities
from devpulse.llm.toxicity import (
    document_toxicity,
    fit_calibration_curve,
    fit_toxicity,
    score_toxicity,
)
from devpulse.llm.words import hash_normalized_words
from tests.builders import make_df
from tests.compare import collect_by_key, read_table_rows, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
    make_docs_df,
)


def text_of(number: int) -> list[str]:
    """Generate words ending in a fixed bigram, with synthetic insults in every fifth document."""
    words = generate_words(number, 60, vocabulary=300) + ["san", "francisco"]
    for i in range(3 if number % 5 == 0 else 0):
        words[20 * i] = f"insult{(number + i) % 4}"
    return words


def make_labels_df(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id long, toxic int", list(rows)))


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
        *((400 + i, 0) for i in range(8)),
    ]
    docs = documents(spark, [*map(text_of, range(400)), *EDGE_CASE_TEXTS])
    return fit_toxicity(
        docs.union(docs),
        make_labels_df(spark, labels + edge_case_labels),
        max_documents=250,
    )


def test_classifies_unseen_texts(spark, classifier):
    scored = score_toxicity(
        documents(spark, map(text_of, range(1000, 1200))), classifier
    )
    assert collect_tuples(scored, "doc_id", "predicted") == [
        (n, int(n % 5 == 0)) for n in range(200)
    ]


@pytest.mark.parametrize("context", ["w1", "san", "insult0", "unknown"])
def test_both_models_return_valid_probability_distributions(classifier, context):
    words = np.append(
        classifier.models["words"][0],
        hash_normalized_words(pa.array(["unknown"])).values,
    )
    contexts = np.repeat(hash_normalized_words(pa.array([context])).values, len(words))
    probabilities = predict_probabilities(classifier.models, contexts, words)
    assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_backoff_uses_continuation_counts_and_neutral_counts_are_pooled(classifier):
    def predict_bigram(context: str, word: str) -> np.ndarray:
        words = hash_normalized_words(pa.array([context, word]))
        return predict_probabilities(classifier.models, words[0], words[1])[0]

    assert predict_bigram("san", "francisco").min() > 0.9
    assert (
        predict_bigram("unknown", "francisco").max()
        < predict_bigram("unknown", "w1").min() / 10
    )
    # Insults take up to 5% of the toxic model's probability mass, scaling all neutral words equally.
    neutral_ratios = np.quantile(
        [np.divide(*predict_bigram("unknown", f"w{n}")) for n in range(300)], [0.1, 0.9]
    )
    assert (
        0.95 < neutral_ratios[0] and neutral_ratios[1] < neutral_ratios[0] + 0.005 < 1
    )
    assert np.divide(*predict_bigram("unknown", "insult0")) > 50


def test_edge_case_rows_are_scored_on_text_only(spark, classifier):
    long_text = " ".join(word for seed in range(0, 20_000, 5) for word in text_of(seed))
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (None, ""), (1, "")]
    scores = collect_tuples(
        score_toxicity(make_docs_df(spark, rows), classifier), "doc_id", "score"
    )
    assert len(scores) == len(rows) and len({score for _, score in scores[:4]}) == 1
    assert (
        all(0 <= score < 0.3 for _, score in scores[:-1]) and 0.5 < scores[-1][1] <= 1
    )
    assert score_toxicity(documents(spark, []), classifier).isEmpty()


def test_empty_labels_yield_constant_low_score(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = collect_tuples(
        score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, []))), "score"
    )
    assert [score for (score,) in scores] == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    ratios = rng.normal(0, 0.05, 20_000)
    toxic = rng.random(20_000) < 1 / (1 + np.exp(2 - 40 * ratios))
    assert fit_calibration_curve(ratios, toxic, toxic.mean()) == pytest.approx(
        (40, -2), rel=0.05
    )


def test_sample_data_meets_f1_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(row: dict) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    labels = read_table_rows(sample_dir, "labels")
    scored = collect_by_key(document_toxicity(spark, sample_dir), "doc_id")
    assert all(row["held_out"] == is_held_out(row) for row in scored.values())
    held_out = filter(is_held_out, labels)
    eval_pairs = [
        (row["toxic"], scored[row["doc_id"]]["predicted"]) for row in held_out
    ]
    actual, predicted = np.array(eval_pairs).T
    assert 2 * (actual @ predicted) / (actual.sum() + predicted.sum()) > 0.7

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row) else row for row in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(
            flipped_labels, pq.read_schema(f"{sample_dir}/labels.parquet")
        ),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    rerun_scores = dict(
        collect_tuples(document_toxicity(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scored.items()}, abs=1e-6
    )
