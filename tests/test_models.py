"""Test models for holdout accuracy, data leakage and agreement with reference solutions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from devpulse.models import classifiers, suggestions
from devpulse.models.classifiers import (
    predict_question_answered,
    predict_question_language,
)
from devpulse.models.forecast import forecast_weekly_questions
from devpulse.models.repos import cluster_repo_activity, fit_star_model
from devpulse.models.suggestions import SHRINKAGE, suggest_question_tags
from tests.builders import date_at, make_tagged_questions, write_inputs
from tests.compare import (
    normalized,
    get_week_start,
    read_table_rows,
    parse_question_tags,
    collect_tuples,
)

COUNTS = ("stars", "forks", "open_issues", "total_commits_last_year")


def is_held_out(question: dict) -> bool:
    return question["question_id"] % 5 == 0


def copy_with_modified_holdout(data_dir: str, target_dir, get_overrides) -> str:
    """Copy the input tables, updating each holdout question with ``get_overrides(row)``."""
    questions = read_table_rows(data_dir, "stored_questions")
    return write_inputs(
        target_dir,
        stored_questions=[
            row | get_overrides(row) if is_held_out(row) else row for row in questions
        ],
        language_tags=read_table_rows(data_dir, "language_tags"),
    )


def get_complete_repos(data_dir: str) -> list[dict]:
    repos = sorted(
        read_table_rows(data_dir, "stored_repos"), key=lambda row: row["repository"]
    )
    return [
        row for row in repos if all(row[x] is not None and row[x] >= 0 for x in COUNTS)
    ]


def log_counts(repos: list[dict]) -> np.ndarray:
    return np.log1p([[row[name] for name in COUNTS] for row in repos])


def test_answer_model_is_accurate_without_holdout_leakage(spark, sample_dir, tmp_path):
    questions = read_table_rows(sample_dir, "stored_questions")
    labeled = [row for row in questions if row["is_answered"] is not None]
    result = collect_tuples(predict_question_answered(spark, sample_dir))
    ids, answered, probs = map(np.array, zip(*result))
    assert list(ids) == sorted(
        row["question_id"] for row in labeled if is_held_out(row)
    )
    auc = (1 + np.sign(probs[answered, None] - probs[~answered]).mean()) / 2
    assert auc > 0.7
    base_rate = np.mean([row["is_answered"] for row in labeled if not is_held_out(row)])
    assert np.mean((probs - answered) ** 2) < 0.9 * np.mean((base_rate - answered) ** 2)

    overrides = {"is_answered": False, "answer_count": 0, "view_count": 0, "score": 0}
    modified_dir = copy_with_modified_holdout(
        sample_dir, tmp_path, lambda row: overrides
    )
    rerun_probs = dict(
        collect_tuples(
            predict_question_answered(spark, modified_dir), "question_id", "probability"
        )
    )
    assert [rerun_probs[question_id] for question_id in ids] == list(probs)


def test_answer_model_returns_valid_probabilities_on_messy_data(spark, messy_dir):
    probs = collect_tuples(predict_question_answered(spark, messy_dir), "probability")
    assert probs and all(0 <= prob <= 1 for (prob,) in probs)


def test_models_handle_empty_training_set(spark, tmp_path):
    questions = [
        {"question_id": 5, "tags": "go,web", "is_answered": True},
        {"question_id": 6},
    ]
    language_tags = [{"language": "go", "tag": "go"}]
    data_dir = write_inputs(
        tmp_path, stored_questions=questions, language_tags=language_tags
    )
    assert collect_tuples(predict_question_answered(spark, data_dir)) == [
        (5, True, 0.5)
    ]
    predictions_df = predict_question_language(spark, data_dir)
    assert collect_tuples(predictions_df) == [(5, "go", None), (6, None, None)]
    assert collect_tuples(suggest_question_tags(spark, data_dir)) == [(5, "web", [])]


def test_language_model_trains_on_single_untitled_example(spark, tmp_path):
    language_tags = [{"language": "go", "tag": "go"}]
    questions = make_tagged_questions("go", "web")
    data_dir = write_inputs(
        tmp_path, stored_questions=questions, language_tags=language_tags
    )
    assert collect_tuples(predict_question_language(spark, data_dir)) == [
        (2, None, "go")
    ]


def test_language_model_is_accurate_without_holdout_leakage(
    spark, sample_dir, tmp_path
):
    language_tags = read_table_rows(sample_dir, "language_tags")
    labels = {}
    for row in read_table_rows(sample_dir, "stored_questions"):
        languages = [
            entry["language"]
            for entry in language_tags
            if entry["tag"] in parse_question_tags(row)
        ]
        if not languages or (len(languages) == 1 and is_held_out(row)):
            labels[row["question_id"]] = next(iter(languages), None)
    result = collect_tuples(predict_question_language(spark, sample_dir))
    assert [row[:2] for row in result] == sorted(labels.items())
    assert (
        np.mean([actual == predicted for _, actual, predicted in result if actual])
        > 0.7
    )

    modified_dir = copy_with_modified_holdout(
        sample_dir, tmp_path, lambda row: {"tags": "rust"}
    )
    rerun_result = collect_tuples(
        predict_question_language(spark, modified_dir).drop("actual_language")
    )
    assert {(question_id, predicted) for question_id, _, predicted in result} <= set(
        rerun_result
    )


def test_answer_model_raises_when_not_converged(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_ITERATIONS", 2)
    with pytest.raises(classifiers.ConvergenceError):
        predict_question_answered(spark, messy_dir)


def test_language_model_uses_rare_words_in_large_vocabulary(spark):
    titles_df = spark.range(320_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'go', 'rust') AS actual_language",
        "array(string(id)) AS words",
    )
    model = classifiers.fit_language_model(titles_df)
    predictions_df = classifiers.with_predicted_language(titles_df, model)
    assert (
        predictions_df.where("predicted_language = actual_language").count() == 320_000
    )


def test_question_with_many_tags_is_ranked_separately(spark, tmp_path, monkeypatch):
    limits = []
    top_per_group = suggestions.top_per_group
    monkeypatch.setattr(
        suggestions,
        "top_per_group",
        lambda *args: limits.append(args[-1]) or top_per_group(*args),
    )
    tags = [f"t{i:04d}" for i in range(2000)]
    questions = [
        {"question_id": 5 * n + 1, "tags": f"hub,{tag}"} for n, tag in enumerate(tags)
    ]
    questions += make_tagged_questions(
        *[None] * 4, ",".join(["hub", *tags]), *[None] * 4, "hub,x"
    )[4::5]
    suggestions_df = suggest_question_tags(
        spark, write_inputs(tmp_path, stored_questions=questions)
    )
    assert collect_tuples(suggestions_df) == [
        (5, "t1999", ["t1999"]),
        (10, "x", tags[:5]),
    ]
    assert max(limits) == 5 + suggestions.FEW_TAGS


@pytest.mark.parametrize("few_tags", [suggestions.FEW_TAGS, 1])
def test_suggestions_match_brute_force_ranking(spark, any_dir, monkeypatch, few_tags):
    monkeypatch.setattr(suggestions, "FEW_TAGS", few_tags)
    questions = read_table_rows(any_dir, "stored_questions")
    training_tags = [
        parse_question_tags(row) for row in questions if not is_held_out(row)
    ]
    counts = Counter(tag for tags in training_tags for tag in tags)
    cooccurrences = Counter(
        (a, b) for tags in training_tags for a in tags for b in tags
    )

    def get_top_tags(known_tags: list[str]) -> list[str]:
        def sort_key(tag: str) -> tuple:
            score = max(
                cooccurrences[other, tag] / (counts[other] + SHRINKAGE)
                for other in known_tags
            )
            return -score, 0 if score else -counts[tag], tag

        return sorted(counts.keys() - known_tags, key=sort_key)[:5]

    assert collect_tuples(suggest_question_tags(spark, any_dir)) == sorted(
        (row["question_id"], tags[-1], get_top_tags(tags[:-1]))
        for row in questions
        if is_held_out(row) and len(tags := parse_question_tags(row)) > 1
    )


def test_suggestions_meet_minimum_hit_rate(spark, sample_dir):
    result = collect_tuples(suggest_question_tags(spark, sample_dir))
    assert (
        np.mean(
            [hidden_tag in suggested_tags for _, hidden_tag, suggested_tags in result]
        )
        > 0.4
    )


def test_forecast_error_is_comparable_to_mean_baseline(spark, sample_dir):
    questions = [
        row
        for row in read_table_rows(sample_dir, "stored_questions")
        if row["creation_date"]
    ]
    counts = Counter(
        (tag, get_week_start(row["creation_date"]))
        for row in questions
        for tag in parse_question_tags(row)
    )
    last_week = get_week_start(max(row["creation_date"] for row in questions))
    weeks = [last_week - timedelta(weeks=offset) for offset in range(12)]
    result = collect_tuples(forecast_weekly_questions(spark, sample_dir))
    assert [row[:4] for row in result] == sorted(
        (
            language,
            week,
            counts[tag, week],
            sum(counts[tag, past_week] for past_week in weeks[4:]) / 8,
        )
        for language, tag in map(
            dict.values, read_table_rows(sample_dir, "language_tags")
        )
        for week in weeks[:4]
    )
    actual, baseline, forecast = np.array([row[2:] for row in result]).T
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() <= 1.25 * np.abs(baseline - actual).sum()


def test_forecast_follows_trend_without_holdout_leakage(spark, tmp_path):
    def forecast_after_20_rising_weeks(holdout_count: int) -> list[tuple]:
        weeks = [week for week in range(20) for _ in range(week + 1)] + [
            23
        ] * holdout_count
        questions = [
            {
                "question_id": question_id,
                "tags": "go",
                "creation_date": date_at(7 * week),
            }
            for question_id, week in enumerate(weeks)
        ]
        data_dir = write_inputs(
            tmp_path / str(holdout_count),
            stored_questions=[*questions, {"question_id": -1, "tags": "go"}],
            language_tags=[
                {"language": name, "tag": name} for name in ("go", "unasked")
            ],
        )
        return collect_tuples(forecast_weekly_questions(spark, data_dir).drop("actual"))

    counts = np.arange(1.0, 21)
    means = np.array(
        [[counts[:end][-n:].mean() for n in (8, 2, 26)] for end in range(8, 21)]
    )
    baseline = means[:, 0]
    features = means[:, 1:] - means[:, :1]
    expected = []
    for horizon in range(1, 5):
        train_features = features[:-horizon]
        residuals = counts[7 + horizon :] - baseline[:-horizon]
        weighted = train_features.T / (baseline[:-horizon] + 1)
        slopes = np.linalg.solve(
            weighted @ train_features + np.eye(2), weighted @ residuals
        )
        expected.append(baseline[-1] + features[-1] @ slopes / 2)

    result = forecast_after_20_rising_weeks(1)
    assert [row[-1] for row in result] == pytest.approx(
        [*expected, 0, 0, 0, 0], abs=1e-4
    )
    assert baseline[-1] < expected[0] < expected[-1]
    assert forecast_after_20_rising_weeks(500) == result


def test_star_model_matches_closed_form_ridge_solution(spark, any_dir):
    repos_by_language = defaultdict(list)
    for row in get_complete_repos(any_dir):
        repos_by_language[normalized(row["language"])].append(row)

    def fit_ridge(repos: list[dict]) -> list[float]:
        design = log_counts(repos)
        stars, design[:, 0] = design[:, 0].copy(), 1
        weights = np.linalg.solve(
            design.T @ design + np.diag([0, 1, 1, 1]), design.T @ stars
        )
        return [
            len(repos),
            *weights,
            1 - np.mean((stars - design @ weights) ** 2) / stars.var(),
        ]

    expected = {
        key: pytest.approx(fit_ridge(rows))
        for key, rows in repos_by_language.items()
        if len(rows) >= 10
    }
    assert expected
    assert {
        key: fit for key, *fit in collect_tuples(fit_star_model(spark, any_dir))
    } == expected


def test_clusters_converge_and_are_ordered_by_stars(spark, any_dir, sample_dir):
    repos = get_complete_repos(any_dir)
    points = log_counts(repos)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = collect_tuples(cluster_repo_activity(spark, any_dir))
    names, clusters, distances = map(np.array, zip(*result))
    assert list(names) == [row["repository"] for row in repos]

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99
    if any_dir == sample_dir:
        assert np.sum(distances**2) <= 0.35 * np.sum(points**2)
        assert collect_tuples(cluster_repo_activity(spark, any_dir)) == result


@pytest.mark.parametrize("stars", [[3], [0, 9], [0, 10**6, 10**6 + 1, 10**6 + 2]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, stars):
    repos = [
        dict.fromkeys(COUNTS, 1) | {"repository": f"{i}/{suffix}", "stars": count}
        for i, count in enumerate(stars)
        for suffix in "ab"
    ]
    assert collect_tuples(
        cluster_repo_activity(spark, write_inputs(tmp_path, stored_repos=repos))
    ) == [
        (row["repository"], stars.index(row["stars"]), pytest.approx(0, abs=1e-9))
        for row in repos
    ]
