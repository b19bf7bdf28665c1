"""Streaming jobs for repositories. Results do not depend on arrival order or batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devpulse import schemas
from devpulse.functions.columns import indicator, coalesce_zero
from devpulse.functions.metrics import is_popular, stars_forks_ratio
from devpulse.functions.text import language_key
from devpulse.operators.selection import earliest_per_key, latest_per_key
from devpulse.schemas import BIGINT, INT, TEXT, TIMESTAMP, make_schema, select_fields
from devpulse.session import cached
from devpulse.sources.extracts import (
    DETAIL_FIELDS,
    extract_popular_items,
    extract_repo_details,
)
from devpulse.sources.responses import (
    ITEM_ORDER,
    RESPONSE_ORDER,
    filter_accepted,
    to_quarantine_rows,
)
from devpulse.sources.versions import LoadId
from devpulse.streaming.runner import Pace, StatefulStream, Stream
from devpulse.streaming.state import MergeOnReadTable, latest_row_changelog

# Rows carry their response's sort key. It is null for seed rows, so they sort before any response.
_RESPONSE_SORT_KEY = make_schema(fetched_at=TIMESTAMP, response_id=BIGINT)
_LISTINGS = make_schema(schemas.POPULAR, _RESPONSE_SORT_KEY, item_index=INT)
_DETAILS = select_fields(schemas.REPOS, "repository", *DETAIL_FIELDS, "analysis_date")

_TOTALS = make_schema(
    language=TEXT,
    repo_count=BIGINT,
    popular_count=BIGINT,
    star_sum=BIGINT,
    star_count=BIGINT,
    total_open_issues=BIGINT,
)
_CONTRIBUTION = make_schema(make_schema(micros=BIGINT, snapshot_id=BIGINT), _TOTALS)


def _merge_accepted(
    stream: Stream, validated_df: DataFrame, target: MergeOnReadTable
) -> DataStreamWriter:
    """Quarantine each micro-batch's rejected rows and merge the accepted rows into ``target``."""

    def write_batch(batch_df: DataFrame, load: LoadId) -> None:
        with cached(batch_df):
            stream.quarantine().update(to_quarantine_rows(batch_df), load)
            target.update(filter_accepted(batch_df), load)

    return stream.each_batch(validated_df, write_batch)


class PopularInsert(Stream):
    """Keeps the earliest listing per repository name, seeded from the stored popular table."""

    name = "popular_insert"

    def _popular(self) -> MergeOnReadTable:
        table = self.table("popular", _LISTINGS, seed="stored_popular")
        return MergeOnReadTable(
            table, lambda rows: earliest_per_key(rows, ["name"], ITEM_ORDER)
        )

    def writer(self) -> DataStreamWriter:
        items_df = extract_popular_items(self.documents("search_responses"))
        listings_df = items_df.withColumn("stars_forks_ratio", stars_forks_ratio())
        return _merge_accepted(self, listings_df, self._popular())

    def result(self) -> DataFrame:
        return self._popular().read().select(*schemas.POPULAR.names)


class RepoUpsert(Stream):
    """Keeps the latest valid details per repository, seeded from the stored repository table."""

    name = "repo_upsert"

    def _repos(self) -> MergeOnReadTable:
        table = self.table(
            "repos", make_schema(_DETAILS, _RESPONSE_SORT_KEY), seed="stored_repos"
        )
        return MergeOnReadTable(
            table, lambda rows: latest_per_key(rows, ["repository"], RESPONSE_ORDER)
        )

    def writer(self) -> DataStreamWriter:
        details_df = extract_repo_details(self.documents("detail_responses"))
        updates_df = details_df.withColumn("analysis_date", F.col("run_date"))
        return _merge_accepted(self, updates_df, self._repos())

    def result(self) -> DataFrame:
        return self._repos().read().select(*_DETAILS.names)


def _compute_contributions(snapshots_df: DataFrame) -> DataFrame:
    """Compute each snapshot's contribution to its language's totals, keyed by ``repository``."""
    contribution_exprs = {
        "micros": F.unix_micros("fetched_at"),
        "language": language_key(),
        "repo_count": F.lit(1),
        "popular_count": indicator(is_popular()),
        "star_sum": coalesce_zero("stars"),
        "star_count": indicator(F.isnotnull("stars")),
        "total_open_issues": coalesce_zero("open_issues"),
    }
    return snapshots_df.withColumns(contribution_exprs).select(
        *_CONTRIBUTION.names, "repository"
    )


def _compute_deltas(contributions_df: DataFrame) -> DataFrame:
    """Retract a repository's previous contribution and add the new one on a newer snapshot."""
    changelog_df = latest_row_changelog(
        contributions_df, ["repository"], _CONTRIBUTION.names[:2]
    )
    delta_exprs = [
        (F.col("sign") * F.col(name)).alias(name) for name in _TOTALS.names[1:]
    ]
    return changelog_df.select("language", *delta_exprs)


def _sum_language_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("language").agg(
        *(F.sum(name).alias(name) for name in _TOTALS.names[1:])
    )


class LanguageTotals(StatefulStream):
    """Keeps each repository's latest contribution in the state store and sums the deltas."""

    name = "language_totals"

    def _totals(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.table("totals", _TOTALS), _sum_language_totals)

    def writer(self) -> DataStreamWriter:
        deltas_df = _compute_deltas(
            _compute_contributions(self.landed("repo_snapshots"))
        )
        return self.merge_into(deltas_df, self._totals())

    def result(self) -> DataFrame:
        totals_df = self._totals().read().where(F.col("repo_count") > 0)
        return totals_df.select(
            "language",
            "repo_count",
            "popular_count",
            F.try_divide("star_sum", "star_count").alias("avg_stars"),
            "total_open_issues",
        )


def stream_popular_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Insert new repositories from search responses into the popular table and return the table.

    Rows from the stored table never change. For a new name, the earliest listing is kept even if
    it arrives last.
    """
    return PopularInsert(spark, data_dir, out_dir, pace).run()


def stream_repo_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert repository details as responses arrive and return the current details.

    The latest valid response takes precedence, so a late arrival cannot overwrite newer values.
    """
    return RepoUpsert(spark, data_dir, out_dir, pace).run()


def stream_language_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain running totals per language from each repository's latest snapshot.

    If a repository changes language, its contribution moves to the new language. Languages with no
    remaining repositories are dropped.
    """
    return LanguageTotals(spark, data_dir, out_dir, pace).run()
