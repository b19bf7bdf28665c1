"""Rule-based quality filtering with metrics computed once per document.

The metrics table stores each document's metrics and a bitmask of the rules it fails. A policy is a
mask over those bits, so applying a different policy or running a rule ablation only reads the
small metrics table and never rescans the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.ragged import Ragged, concat_ranges
from devpulse.llm.tables import read_texts
from devpulse.llm.words import (
    Words,
    is_in_charset,
    hash_bytes,
    map_texts,
    mix64,
    split_words,
    hash_ngrams,
)

SYMBOL_CHARS = "#*$%&|<>"
SENTENCE_END_CHARS = ".!?\"'"
REPEAT_NGRAM_SIZE = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_capitals",
    "n_digits",
)

# Failure condition for each rule. A rule's bit is its position here, so add new rules at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_ended_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}

# Rules enforced by each policy version. Published versions must not be changed.
_BASE_RULES = ("too_short", "repeated_phrases")
_JUNK_RULES = ("symbols", "shouting", "mostly_digits", "odd_word_length")
POLICIES = {
    1: _BASE_RULES,
    2: (*_BASE_RULES, *_JUNK_RULES),
    3: (*_BASE_RULES, *_JUNK_RULES, "duplicate_lines", "unfinished_lines", "too_long"),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    ngrams = hash_ngrams(words, REPEAT_NGRAM_SIZE)
    keys = ngrams.values ^ mix64(ngrams.owners)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = concat_ranges(words.starts, ngrams.sizes)[counts[inverse] > 1]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        covered[starts + offset] = True
    return words.count(covered)


def _compute_line_metrics(words: Words) -> dict:
    """Compute line-level metrics for each text, ignoring blank lines."""
    data = words.text.values
    ends = words.line_ends()
    by_line = words.by_line()
    non_blank = by_line.sizes > 0
    starts = np.concatenate([[0], ends[:-1] + 1])[non_blank]
    ends = ends[non_blank]
    lines = Ragged(
        hash_bytes(data, starts, ends), np.searchsorted(starts, words.text.offsets)
    )
    last_bytes = data[words.ends[by_line.offsets[1:][non_blank] - 1] - 1]
    return {
        "n_lines": lines.sizes,
        "n_dup_lines": lines.sizes - lines.distinct().sizes,
        "n_ended_lines": lines.count(is_in_charset(last_bytes, SENTENCE_END_CHARS)),
    }


def _compute_text_metrics(texts: pa.Array) -> dict:
    words = split_words(texts)
    text = words.text
    # Words are split on ASCII whitespace, so every multibyte character is inside a word.
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    metrics = {
        "n_words": words.hashes.sizes,
        "word_chars": words.hashes.sum(words.ends - words.starts) - continuation_bytes,
        "n_symbols": text.count(is_in_charset(text.values, SYMBOL_CHARS)),
        "n_capitals": text.count(is_in_charset(text.values, string.ascii_uppercase)),
        "n_digits": text.count(is_in_charset(text.values, string.digits)),
        "n_repeat_words": _count_repeated_words(words.hashes),
        **_compute_line_metrics(words),
    }
    return {name: metrics[name] for name in METRIC_COLUMNS}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum({1 << list(RULES).index(name) for name in rules})


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = map_texts(
        _compute_text_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    failures = sum(
        F.expr(sql).cast("long") * rule_mask([name]) for name, sql in RULES.items()
    )
    metrics_df = docs.select(passthrough_col, metrics.alias("measures")).select(
        "*", "measures.*"
    )
    return metrics_df.drop("measures").withColumn("failures", failures)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS`` and the ``failures`` bitmask for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one, and ``n_repeat_words`` counts words covered by repeated 8-grams.
    Null or blank text has all-zero metrics and fails ``too_short``. Rows are evaluated
    independently, regardless of id. Other columns are ignored, and empty input gives empty output.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def passes_rules(rules: Iterable[str]) -> Column:
    """Return a metrics table predicate that is true for documents passing all ``rules``."""
    return F.col("failures").bitwiseAND(rule_mask(rules)) == 0


def apply_policy(metrics_df: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and rejection ``reasons`` to the metrics table."""
    rules = POLICIES[version]
    reasons = F.array_compact(
        F.array(*(F.when(~passes_rules([name]), name) for name in rules))
    )
    return metrics_df.withColumns(
        {"kept": passes_rules(rules), "policy": F.lit(version), "reasons": reasons}
    )


def filter_by_quality(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Does not shuffle."""
    metrics_df = _with_quality_metrics(docs, F.struct("*").alias("row"))
    return metrics_df.where(passes_rules(POLICIES[version])).select("row.*")


def _count_failure_patterns(metrics_df: DataFrame) -> DataFrame:
    """Count documents and words per combination of failed rules (a low-cardinality key)."""
    totals = F.count("*").alias("documents"), F.sum("n_words").alias("words")
    return metrics_df.groupBy("failures").agg(*totals)


def _sum_where(col_name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def compute_rule_ablations(
    metrics_df: DataFrame, version: int = CURRENT_POLICY
) -> DataFrame:
    """Compute each rule's marginal impact under a policy. Empty input gives empty output.

    ``failing`` counts the documents that fail the rule. ``decisive`` counts those among them that
    pass every other rule in the policy. If the rule is ``enforced``, disabling it would keep these
    documents; otherwise, enabling it would reject them.
    """
    policy_mask = rule_mask(POLICIES[version])
    patterns = _count_failure_patterns(metrics_df).select(
        "*", F.posexplode(F.array(*map(F.lit, RULES))).alias("bit", "rule")
    )
    rule_bit = F.expr("shiftleft(1L, bit)")
    fails_rule = F.col("failures").bitwiseAND(rule_bit) != 0
    is_decisive = (
        F.col("failures").bitwiseAND(rule_bit.bitwiseOR(policy_mask)) == rule_bit
    )
    return patterns.groupBy(
        "rule", "bit", (rule_bit.bitwiseAND(policy_mask) != 0).alias("enforced")
    ).agg(
        _sum_where("documents", fails_rule).alias("failing"),
        _sum_where("documents", is_decisive).alias("decisive"),
        _sum_where("words", is_decisive).alias("decisive_words"),
    )


def compare_policies(
    metrics_df: DataFrame, policies: Mapping[int, Iterable[str]] = POLICIES
) -> DataFrame:
    """Count the documents and words each ``policy`` keeps. Empty input gives empty output."""
    masks = [
        F.struct(F.lit(version).alias("policy"), F.lit(rule_mask(rules)).alias("mask"))
        for version, rules in policies.items()
    ]
    passes_policy = F.col("failures").bitwiseAND(F.col("mask")) == 0
    return (
        _count_failure_patterns(metrics_df)
        .select("*", F.inline(F.array(*masks)))
        .groupBy("policy")
        .agg(
            _sum_where("documents", passes_policy).alias("kept"),
            _sum_where("documents", ~passes_policy).alias("rejected"),
            _sum_where("words", passes_policy).alias("kept_words"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the current policy."""
    evaluated = apply_policy(compute_quality_metrics(read_texts(spark, data_dir)))
    base_failed = (~passes_rules(POLICIES[BASE_POLICY])).alias("base_failed")
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS[:5],
        base_failed,
        "kept",
        "policy",
        "reasons",
        "failures",
        *METRIC_COLUMNS[5:],
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that fail each quality rule and those whose outcome it alone decides."""
    return compute_rule_ablations(compute_quality_metrics(read_texts(spark, data_dir)))
