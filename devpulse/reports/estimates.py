"""Approximate reports that use far less memory and shuffle than their exact equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from devpulse.functions.dates import utc_week_start
from devpulse.functions.text import distinct_tags, language_key
from devpulse.operators.itemsets import generate_item_pairs
from devpulse.operators.merge import find_new_rows
from devpulse.operators.sketches import (
    estimate_distinct_count,
    build_hll_sketch,
    find_heavy_hitters,
    bloom_filter_new_rows,
)
from devpulse.plans.run import Run
from devpulse.schemas import DATE, TEXT, make_schema
from devpulse.sources.snapshots import get_latest_repos
from devpulse.sources.tables import read_table

ACTIVITY_SKETCHES = make_schema(language=TEXT, week_start=DATE, sketch=BinaryType())

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct questions in the snapshots, per polled tag and overall."""
    snapshots = read_table(spark, data_dir, "question_snapshots")
    by_tag = snapshots.groupBy("tag").agg(
        F.count("*").alias("row_count"), build_hll_sketch("question_id").alias("sketch")
    )
    overall = by_tag.agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    ).fillna(0)
    return by_tag.unionByName(overall, allowMissingColumns=True).select(
        "tag",
        F.isnull("tag").alias("is_total"),
        "row_count",
        estimate_distinct_count("sketch").alias("approx_questions"),
    )


def approx_rolling_active_repos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct repositories with a push per language, over one- and four-week windows.

    One HyperLogLog sketch per language and week is written to the ``activity_sketches`` table.
    These can be merged to cover any other range of weeks without rescanning the snapshots.
    """
    pushes = read_table(spark, data_dir, "repo_snapshots").where(
        F.isnotnull("pushed_at")
    )
    weekly = pushes.groupBy(
        language_key(), utc_week_start("pushed_at").alias("week_start")
    )
    sketches = Run.start(spark, data_dir, out_dir).output(
        "activity_sketches", ACTIVITY_SKETCHES
    )
    sketches.replace(
        weekly.agg(build_hll_sketch(F.xxhash64("repository")).alias("sketch"))
    )

    language_window = Window.partitionBy("language").orderBy(F.unix_date("week_start"))
    four_week_sketch = F.hll_union_agg("sketch").over(
        language_window.rangeBetween(-21, 0)
    )
    rolling_sketches = sketches.read().withColumn("four_weeks", four_week_sketch)
    return rolling_sketches.select(
        "language",
        "week_start",
        estimate_distinct_count("sketch").alias("approx_week"),
        estimate_distinct_count("four_weeks").alias("approx_four_weeks"),
    )


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of current star counts per language.

    Useful for choosing thresholds. Each is an observed value with a rank error of at most 0.05%.
    """
    latest = get_latest_repos(
        read_table(spark, data_dir, "repo_snapshots"), "language", "stars"
    )
    quantiles = F.percentile_approx(
        "stars", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_language = latest.where(F.isnotnull("stars")).groupBy(language_key())
    return by_language.agg(
        F.count("*").alias("repo_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def approx_heavy_tag_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent tag pairs in the raw snapshots without counting every pair."""
    pairs = generate_item_pairs(
        read_table(spark, data_dir, "question_snapshots"), distinct_tags("tags")
    )
    pair = F.struct(F.col("a").alias("tag_a"), F.col("b").alias("tag_b")).alias("pair")
    heavy_hitters = find_heavy_hitters(pairs.select(pair), "pair", min_share)
    return heavy_hitters.select("pair.*", F.col("count").alias("approx_count"))


def approx_unstored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polled questions that are definitely not stored and need no conflict check on insert.

    A Bloom filter drops snapshots of stored questions before the shuffle. Stored questions are
    never returned, but false positives exclude about 0.5% of new ones. If the filter would be too
    large to broadcast, fall back to an exact anti-join, which is cheaper than shuffling the filter
    and misses no new questions.
    """
    snapshots = read_table(spark, data_dir, "question_snapshots")
    stored = read_table(spark, data_dir, "stored_questions")

    def get_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("question_id").agg(F.min("fetched_at").alias("first_seen"))

    new_snapshots = bloom_filter_new_rows(snapshots, stored, "question_id")
    if new_snapshots is None:
        return find_new_rows(get_first_seen(snapshots), stored, "question_id")
    return get_first_seen(new_snapshots)
