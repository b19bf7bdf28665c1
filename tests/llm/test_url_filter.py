"""Tests for URL filtering: hand-written cases and indexed versus brute-force rule matching."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from devpulse.llm import url_filter
from devpulse.llm.url_filter import (
    compile_default_rules,
    filter_urls,
    index_rules,
    compile_pattern_rules,
)
from devpulse.operators import joins
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.texts import with_clashing_columns

# Synthetic URLs, each with its expected host, path, rule, verdict and pattern.
CASES = [
    (None, "", "", None, "allow", None),
    ("example.net/x", "", "", None, "allow", None),
    ("http://net/", "net", "/", "net/", "block", None),
    ("http://a.net", "a.net", "", None, "allow", None),
    ("http://a.net?/", "a.net", "", None, "allow", None),
    ("http://planet/x", "planet", "/x", None, "allow", None),
    ("http://a.net:80/x", "a.net:80", "/x", None, "allow", None),
    (
        "HTTP://É.Example.NET/en/1#a",
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
        None,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block", None),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block", None),
    ("http://a\n.net/b\nc", "a\n.net", "/b\nc", "net/", "block", None),
    ("http://a.com/?to=http://b.net/", "a.com", "/", None, "allow", None),
    ("http://casino-x.org/fr/", "casino-x.org", "/fr/", "org/fr/", "allow", None),
    ("http://m.casino-x.org/de/", "m.casino-x.org", "/de/", None, "block", "||casino-"),
    ("http://a.org/Setup.EXE", "a.org", "/Setup.EXE", None, "block", ".exe|"),
    (
        "http://a.net/" + "ab/" * 50_000,
        "a.net",
        "/" + "ab/" * 50_000,
        "net/",
        "block",
        None,
    ),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(make_df(spark, "page_id long, url string", list(rows)))


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(
        make_df(spark, "action string, pattern string", list(rows))
    )


def matches_pattern(pattern: str, url: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(?:[^\w.%-]|$)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
    )
    prefix = r"^([^/?#]*\.)?" if pattern.startswith("||") else ""
    return bool(
        re.search(prefix + body + "$" * pattern.endswith("|"), url, re.IGNORECASE)
    )


def test_longest_site_rule_takes_precedence_over_patterns(spark):
    rows = [
        *enumerate(case[0] for case in CASES),
        (2, CASES[2][0]),
        (None, CASES[2][0]),
    ]
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(CASES)]
    assert collect_tuples(
        filter_urls(make_pages_df(spark, rows), compile_default_rules(spark))
    ) == [
        (None, *CASES[2][1:]),
        *expected[:3],
        *expected[2:],
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_text(separators: str, count: int) -> str:
        tokens = rng.choices(["ad", "ads", "bad", "x1", "Y", "news"], k=count)
        return "".join(token + rng.choice(separators) for token in tokens)[
            : rng.choice([None, -1])
        ]

    urls = [generate_text("./-?", 5) for _ in range(900)]
    rules = {
        (
            rng.choice(["allow", "block"]),
            f"{prefix}{generate_text('./-*^', rng.randint(2, 4))}{suffix}",
        )
        for prefix in ("", "||", "/", "^")
        for suffix in ("", "|")
        for _ in range(12)
    }

    def find_best_match(url: str) -> tuple:
        matches = [
            (len(rule), action, rule)
            for action, rule in rules
            if matches_pattern(rule, url)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    expected = [(page_id, *find_best_match(url)) for page_id, url in enumerate(urls)]
    assert len({pattern for *_, pattern in expected}) > 20
    verdicts_df = filter_urls(
        make_pages_df(spark, enumerate(f"https://{url}" for url in urls)),
        make_pattern_rules(spark, [*rules, *rules, (None, "ad"), ("block", None)]),
    )
    assert collect_tuples(verdicts_df, "page_id", "verdict", "pattern") == expected


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = make_df(spark, "token string", [("",)] * 3 + [("com",)] * 2 + [("ads",)])
    rules = make_pattern_rules(
        spark, [("block", rule) for rule in ("||ads.com/", "ads.com/", "ad*", "/no/")]
    )
    assert collect_tuples(index_rules(rules, tokens), "rule.name", "token") == [
        ("ad*", ""),
        ("ads.com/", "com"),
        ("||ads.com/", "ads"),
    ]


def test_accepts_empty_tables_and_rejects_unknown_actions(spark):
    pages_df = make_pages_df(spark, [(1, "http://a.net/")])
    assert filter_urls(make_pages_df(spark, []), compile_default_rules(spark)).isEmpty()
    assert collect_tuples(
        filter_urls(pages_df, make_pattern_rules(spark, []), "block"), "verdict"
    ) == [("block",)]
    with pytest.raises(PySparkException, match="allow or block"):
        make_pattern_rules(spark, [("deny", "a")]).collect()


def test_sample_data_matches_reference_sql(spark, sample_dir, corpus_sql):
    verdicts_df = url_filter.page_url_verdicts(spark, sample_dir)
    site_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(site_verdicts_df.drop("pattern"), corpus_sql("site_rule_verdicts"))
