"""Tests for raking: agreement with a reference implementation, edge cases and sampling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm import mixing
from devpulse.llm.mixing import balance_corpus, calibrate, compute_mixture_shares
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns

COLUMNS = "doc_id long, source string, lang string, words long"


def get_sampling_probabilities(spark, rows, targets, keep_share):
    docs = with_clashing_columns(make_df(spark, COLUMNS, rows))
    mixture = calibrate(docs, targets, F.col("words"), keep_share)
    return [
        probability
        for _, probability in collect_tuples(mixture, "doc.doc_id", "probability")
    ]


@pytest.mark.parametrize("few_cells", [mixing.FEW_CELLS, 0])
def test_probabilities_match_iterative_proportional_fitting(
    spark, monkeypatch, few_cells
):
    monkeypatch.setattr(mixing, "FEW_CELLS", few_cells)
    tokens = np.array([[9000.0, 2000], [1500, 700], [800, 600]])
    source_weights = np.array([0.5, 0.3, 0.2])
    lang_weights = np.sqrt(tokens.sum(axis=0))
    fitted, budget = tokens.copy(), 0.1 * tokens.sum()
    for _ in range(100):
        fitted *= (budget * source_weights / fitted.sum(axis=1))[:, None]
        fitted *= budget * lang_weights / lang_weights.sum() / fitted.sum(axis=0)

    cells = [
        (source, lang) for source in ("web", "books", None) for lang in ("en", None)
    ]
    rows = [(i, *cell, int(tokens.flat[i])) for i, cell in enumerate(cells)]
    targets = {"source": {"web": 5, "books": 3, None: 2, "absent": 9}, "lang": 0.5}
    expected = pytest.approx((fitted / tokens).ravel().tolist(), rel=1e-4)
    assert get_sampling_probabilities(spark, rows, targets, 0.1) == expected


def test_infeasible_targets_converge_without_oversampling(spark):
    rows = [(0, "web", "en", 1000), (1, "rare", "fr", 10), (2, "unlisted", "en", 190)]
    rows += [(3, "web", "de", 0), (4, "web", "de", None)]
    uniform_targets = {"source": {"web": 1, "rare": 1}}
    assert get_sampling_probabilities(spark, rows, uniform_targets, 0.5) == [
        0.3,
        1,
        0,
        0.3,
        0.3,
    ]
    conflicting_targets = {"source": {"web": 9, "rare": 1}, "lang": {"en": 1, "fr": 1}}
    assert get_sampling_probabilities(
        spark, rows, conflicting_targets, 0.01
    ) == pytest.approx([0.006, 0.6, 0, 0, 0])


def test_sample_matches_all_three_targets_without_python_udfs(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 7, 'web', 'books') AS source",
        "if(id % 20 < 13, 'en', 'fr') AS lang",
        "if(id % 7 < 5, 'news', 'law') AS topic",
    )
    targets = {
        "source": {"web": 0.5, "books": 0.5},
        "lang": {"en": 0.6, "fr": 0.4},
        "topic": {"news": 0.7, "law": 0.3},
    }
    mixture = calibrate(docs, targets, F.col("doc_id") % 9 + 1, keep_share=0.3)
    assert not any(
        keyword in get_physical_plan(mixture)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    for dimension, value, _, fitted, sampled in collect_tuples(
        compute_mixture_shares(mixture, list(targets))
    ):
        assert fitted == pytest.approx(300_000 * targets[dimension][value], rel=1e-3)
        assert sampled == pytest.approx(fitted, rel=0.03)


def test_edge_case_and_duplicate_rows_get_a_probability(spark):
    texts = [*EDGE_CASE_TEXTS, "All rights reserved.", "All rights reserved."]
    rows = [(None if text is None else len(text), text, None, None) for text in texts]
    docs = make_df(spark, "doc_id long, text string, source string, lang string", rows)
    mixture = balance_corpus(with_clashing_columns(docs))
    actual = collect_tuples(mixture, "doc.topic", "n_tokens", "probability", "sampled")
    assert len(actual) == len(rows) and all(0 < row[2] <= 1 for row in actual)
    assert actual[0][:2] == ("general", 0) and actual[-1][:2] == ("legal", 3)
    assert actual[-1] == actual[-2]


def test_empty_input_returns_no_rows(spark):
    assert get_sampling_probabilities(spark, [], {"source": 0.5, "lang": {}}, 0.5) == []


@pytest.mark.parametrize(
    "targets, keep_share", [({}, 1), ({"lang": 1}, 0), ({"lang": {"a": -1}}, 1)]
)
def test_rejects_invalid_targets_or_keep_share(spark, targets, keep_share):
    with pytest.raises(ValueError):
        get_sampling_probabilities(spark, [], targets, keep_share)
