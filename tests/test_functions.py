"""Tests for column functions, covering edge cases that a naive expression would get wrong."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from devpulse.functions import arrays, dates, documents, metrics, text
from devpulse.schemas import DECIMAL_2, DECIMAL_4
from tests.builders import timestamp_at, date_at, make_df
from tests.compare import collect_dicts


@pytest.fixture
def check(spark):
    """Return a function that checks a column expression against `(*inputs, expected)` cases."""

    def assert_column_values(column, input_schema: str, *cases: tuple) -> None:
        df = make_df(spark, input_schema, [case[:-1] for case in cases]).select(
            column.alias("value")
        )
        assert [row["value"] for row in collect_dicts(df)] == [
            case[-1] for case in cases
        ]

    return assert_column_values


def test_ratio_rounds_half_away_from_zero_and_is_null_if_undefined_or_out_of_range(
    check,
):
    check(
        metrics.rounded_ratio("a", "b", DECIMAL_2),
        "a bigint, b bigint",
        (201, 200, Decimal("1.01")),
        (-201, 200, Decimal("-1.01")),
        (1, -8, Decimal("-0.13")),
        (99_999_999_994, 1000, Decimal("99999999.99")),
        (99_999_999_995, 1000, None),
        (2**63 - 1, 1, None),
        (1, 0, None),
        (None, 3, None),
    )


def test_ratio_matches_decimal_arithmetic(check):
    rng = random.Random(7)
    cases = []
    for _ in range(500):
        b = rng.choice([3, 32, 160, 20_000, 10**12 + 1])
        a = rng.randrange(-1000 * b, 1000 * b)
        cases.append(
            (a, b, (Decimal(a) / b).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        )
    check(metrics.rounded_ratio("a", "b", DECIMAL_4), "a bigint, b bigint", *cases)


def test_answers_per_view_is_zero_without_views(check):
    cases = [
        (1, 4, Decimal("0.25")),
        (3, 0, 0),
        (3, -1, 0),
        (3, None, 0),
        (1_234_567, 1, None),
    ]
    check(metrics.answers_per_view(), "answer_count int, view_count int", *cases)


def test_stars_forks_ratio_treats_zero_forks_as_one(check):
    cases = [(5, 0, 5), (5, 2, Decimal("2.5")), (5, None, None)]
    check(metrics.stars_forks_ratio(), "stars int, forks int", *cases)


def test_activity_score_weights_commits_and_issues(check):
    check(
        metrics.activity_score("commits", "issues"),
        "commits decimal(10,2), issues int",
        (Decimal("1.33"), 5, Decimal("2.80")),
        (Decimal(0), 2**31 - 1, None),
    )


def test_fraction_true_treats_null_as_false(spark):
    df = make_df(spark, "flag boolean", [(True,), (False,), (None,)])
    assert df.agg(metrics.fraction_true("flag")).first()[0] == pytest.approx(1 / 3)


def test_pearson_corr_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        "x double, y int, z double",
        [(1.0, 6, 0.1), (2.0, 4, 0.1), (3.0, 2, 0.1)],
    )
    negative_corr, constant_corr = df.agg(
        metrics.pearson_corr("x", "y"), metrics.pearson_corr("x", "z")
    ).first()
    assert (negative_corr, constant_corr) == (pytest.approx(-1), None)


def test_normalize_key_lowercases_and_trims_unicode_whitespace(check):
    check(
        text.normalize_key("key"),
        "key string",
        ("\t C#\u00a0", "c#"),
        (f"{text.WHITE_SPACE}Vim Script{text.WHITE_SPACE}", "vim script"),
        ("\u200bGo", "\u200bgo"),
        (None, None),
    )


def test_parse_tags_preserves_order_and_drops_blanks_and_duplicates(check):
    check(
        text.parse_tags("tags"),
        "tags string",
        ("b, A,,a , two words,\u3000", ["b", "a", "two words"]),
        (f"{text.WHITE_SPACE}x{text.WHITE_SPACE}", ["x"]),
        ("", []),
        (None, []),
    )


def test_join_tags_skips_nulls_and_keeps_duplicates(check):
    cases = [(["a", None, "b", "a"], "a,b,a"), ([], ""), (None, "")]
    check(text.join_tags("tags"), "tags array<string>", *cases)


def test_split_distinct_splits_only_on_exact_separator(check):
    cases = [("a, B, a", ["a", "B"]), ("a,b", ["a,b"]), ("", None), (None, None)]
    check(text.split_distinct("tags", ", "), "tags string", *cases)


def test_distinct_words_preserves_symbols_in_language_names(check):
    cases = [("C++ or C#, or Größe?", ["c++", "or", "c#", "größe"]), (None, [])]
    check(text.distinct_words("title"), "title string", *cases)


def test_parse_timestamp_accepts_only_api_format(check):
    invalid_values = [
        "2025-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2025-01-31",
        "now",
        "",
        None,
    ]
    check(
        dates.parse_timestamp("sent"),
        "sent string",
        ("2025-01-31T23:59:59Z", datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC)),
        *((value, None) for value in invalid_values),
    )


def test_dates_and_weeks_use_utc_regardless_of_session_time_zone(check, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    epoch_cases = [
        (1_700_000_000, date(2023, 11, 14)),
        (-1, date(1969, 12, 31)),
        (2**62, None),
    ]
    check(dates.epoch_date("seconds"), "seconds bigint", *epoch_cases)
    week_cases = [
        (timestamp_at(), date_at(0)),
        (timestamp_at(microseconds=-1), date_at(-7)),
        (timestamp_at(days=6, hours=23), date_at(0)),
    ]
    check(dates.utc_week_start("instant"), "instant timestamp", *week_cases)


def test_late_arrival_requires_delay_over_one_day(check):
    cases = [
        (timestamp_at(), timestamp_at(days=1), False),
        (timestamp_at(), timestamp_at(days=1, microseconds=1), True),
    ]
    check(dates.is_late_arrival(), "fetched_at timestamp, landed_at timestamp", *cases)


def test_json_root_type_accepts_exactly_one_valid_value(check):
    # These malformed documents are synthetic.
    malformed = [
        "",
        " ",
        "[1,",
        "{} {}",
        "{},{}",
        "[1]]",
        '1,"a":2',
        "[1,]",
        "{'a':1}",
        "NaN",
        None,
    ]
    check(
        documents.json_root_type("body"),
        "body string",
        ('\n {"a": [1, "}"]} ', "object"),
        ("[]", "array"),
        ("null", "scalar"),
        ('1,"closed":true}', None),
        *((body, None) for body in malformed),
    )


def test_is_non_empty_json_array(check):
    cases = [
        ("[0]", True),
        (" [ {} ]", True),
        ("[ \n]", False),
        ("[{}", False),
        ("{}", False),
    ]
    check(documents.is_non_empty_json_array("body"), "body string", *cases)


def test_array_sum_avoids_int_overflow_and_skips_nulls(check):
    cases = [([2**31 - 1, None, 1], 2**31), ([], 0), (None, 0)]
    check(arrays.array_sum("numbers"), "numbers array<int>", *cases)


def test_median_of_sorted_arrays(check):
    cases = [([1, 2, 9], 2.0), ([1, 2], 1.5), ([], None)]
    check(arrays.sorted_median("numbers"), "numbers array<bigint>", *cases)


def test_sum_by_key_aggregates_duplicate_keys(check):
    entries = [{"k": 2, "v": 1}, {"k": 1, "v": 5}, {"k": 2, "v": 3}]
    check(
        F.sort_array(arrays.sum_by_key("entries", "k", "v")),
        "entries array<struct<k:int,v:bigint>>",
        (entries, [{"k": 1, "v": 5}, {"k": 2, "v": 4}]),
        ([], []),
    )
