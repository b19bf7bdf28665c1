"""Rule-based URL filtering that uses an inverted index to avoid a cross join of rules and URLs.

Each rule is indexed by its literal token that occurs in the fewest URLs. Joining on a URL's tokens
yields a few candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm.tables import read_corpus
from devpulse.operators.joins import salted_lookup_join, lookup_join
from devpulse.session import materialize

# (action, host, path prefix)
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Block gambling, pills, adult content, spam, advertising and non-prose pages.
PATTERN_RULES = (
    ("block", "||casino-"),
    ("block", "-casino."),
    ("block", "-bets."),
    ("block", "-pills."),
    ("block", "||adult-"),
    ("block", "^porn^"),
    ("block", "||spam-"),
    ("block", "||ads-"),
    ("block", "||ads."),
    ("block", "/wp-login.php^"),
    ("block", "/checkout/*?"),
    ("block", ".exe|"),
)

# Added to every URL as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""
_SUBDOMAIN_PATTERN = r"^(?:[^/?#]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^\w.%-]|\z)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")


def _extract_tokens(text: Column, pattern: str) -> Column:
    tokens = F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0)
    return F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))


def _compile_rules(
    rules: DataFrame, is_site: bool, name: Column, regex: Column, tokens: Column
):
    action = F.when(F.col("action").isin("allow", "block"), F.col("action")).otherwise(
        F.raise_error(F.concat(F.lit("A rule must allow or block, not "), "action"))
    )
    return rules.where(F.isnotnull(name) & F.isnotnull("action")).select(
        F.struct(
            F.lit(is_site).alias("is_site"),
            name.alias("name"),
            action.alias("action"),
            regex.alias("regex"),
        ).alias("rule"),
        tokens.alias("tokens"),
    )


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``action``, ``host`` and ``path``, skipping rows with nulls.

    A site rule matches URLs on its host or any subdomain whose path starts with the rule's path.
    """
    host = _ascii_lower(F.col("host"))
    path = F.col("path")
    regex = F.concat(
        F.lit(_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        F.lit(r"(?![^/?#])"),
        _escape_regex(path),
    )
    delimited = F.concat(host, F.lit("/"), path)
    return _compile_rules(
        rules,
        True,
        F.concat(host, path),
        regex,
        _extract_tokens(delimited, r"[a-z0-9]++(?!\z)"),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from ``action`` and ``pattern``, skipping rows with nulls.

    Patterns match case-insensitively anywhere after the scheme and use Adblock-style syntax: ``*``
    matches any text and ``^`` a separator or the end of the URL. A leading ``||`` anchors to the
    start of the host or one of its labels, and a trailing ``|`` anchors to the end of the URL.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\||\|\z", ""))
    for symbol, replacement in ((r"\^", _SEPARATOR_PATTERN), (r"\*", ".*?")):
        body = F.replace(body, F.lit(symbol), F.lit(replacement))
    regex = F.concat(
        F.when(pattern.startswith("||"), f"(?is){_SUBDOMAIN_PATTERN}").otherwise(
            "(?is)"
        ),
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    # Skip tokens next to a wildcard or an unanchored end, as they may be only part of a URL token.
    tokens = _extract_tokens(pattern, r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    return _compile_rules(rules, False, pattern, regex, tokens)


def compile_default_rules(spark: SparkSession) -> DataFrame:
    """Compile ``SITE_RULES`` and ``PATTERN_RULES`` into a single DataFrame."""

    def create_df(rows: tuple, *columns: str) -> DataFrame:
        structs = (F.struct(*map(F.lit, row)) for row in rows)
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(F.array(*structs)))
            .toDF(*columns)
        )

    site_rules = compile_site_rules(create_df(SITE_RULES, "action", "host", "path"))
    return site_rules.union(
        compile_pattern_rules(create_df(PATTERN_RULES, "action", "pattern"))
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each ``rule`` by its rarest ``token``, with the count of ``urls`` containing that token.

    Rules with a token that appears in no URL cannot match and are dropped.
    """
    token_counts = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    rule_tokens = rules.select("rule", F.explode("tokens").alias("token"))
    sort_key = F.struct(
        coalesce_zero("urls").alias("urls"), -F.length("token"), "token"
    )
    return (
        lookup_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.token", "rarest.urls", "rule")
        .where("urls > 0")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default_action: str = "allow"
) -> DataFrame:
    """Evaluate each row's ``url`` against the compiled ``rules``.

    The longest matching site rule takes precedence, then the longest matching pattern, then
    ``default_action``. Ties on length prefer block, then the lexicographically greater name.

    Returns ``page_id``, ``host`` (after ``://``, ASCII-lowercased), ``path``, the applied site
    ``rule`` or ``pattern``, and the ``verdict``. A URL that is null or has no ``://`` gets an
    empty host and path. Rows are evaluated independently, regardless of id. Other columns are
    ignored, and empty input produces empty output.
    """
    url_regex = r"(?s)://([^/?#]*)([^?#]*)(.*)"
    host, path, suffix = (
        F.regexp_extract(F.coalesce("url", F.lit("")), url_regex, n) for n in (1, 2, 3)
    )
    pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "url"
    )
    pages = materialize(pages.withColumn("url", F.concat("host", "path", suffix)))

    tokens = F.explode(_extract_tokens(F.col("url"), "[a-z0-9]+")).alias("token")
    url_tokens = pages.select("url").distinct().select("url", tokens)
    candidates = salted_lookup_join(
        url_tokens, index_rules(rules, url_tokens), ["token"], "urls"
    )
    priority = F.struct(
        "rule.is_site", F.length("rule.name"), "rule.action", "rule.name"
    )
    matches = candidates.where(F.regexp_like("url", "rule.regex"))
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("winner"))
    return lookup_join(pages, best_matches, ["url"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("winner.is_site"), F.col("winner.name")).alias("rule"),
        F.coalesce("winner.action", F.lit(default_action)).alias("verdict"),
        F.when(~F.col("winner.is_site"), F.col("winner.name")).alias("pattern"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the applied rule for each page's URL."""
    return filter_urls(
        read_corpus(spark, data_dir, "pages"), compile_default_rules(spark)
    )
