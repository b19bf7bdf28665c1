"""Streaming jobs for questions. Duplicate snapshots and responses are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devpulse.functions.columns import indicator
from devpulse.functions.dates import is_late_arrival, utc_date
from devpulse.operators.merge import find_new_rows
from devpulse.operators.selection import earliest_per_key
from devpulse.schemas import BIGINT, BOOLEAN, DATE, INT, TEXT, TIMESTAMP, make_schema
from devpulse.session import cached
from devpulse.sources.extracts import extract_question_items
from devpulse.sources.responses import ITEM_ORDER, filter_accepted, to_quarantine_rows
from devpulse.sources.snapshots import SNAPSHOT_ORDER
from devpulse.sources.tables import open_table
from devpulse.sources.versions import LoadId
from devpulse.streaming.runner import Pace, StatefulStream, Stream
from devpulse.streaming.state import MergeOnReadTable, deduplicate_stream

_FEED = make_schema(
    question_id=BIGINT, creation_date=DATE, title=TEXT, tag=TEXT, fetched_at=TIMESTAMP
)

_DAILY_COUNTS = make_schema(
    tag=TEXT,
    fetch_date=DATE,
    snapshot_count=BIGINT,
    question_count=BIGINT,
    answered_count=BIGINT,
    late_count=BIGINT,
)

# Values are stored with their snapshot's sort key so that late arrivals are ordered correctly.
_SNAPSHOT_SORT_KEY = make_schema(fetched_at=TIMESTAMP, snapshot_id=BIGINT)
_PROGRESS = make_schema(
    question_id=BIGINT,
    sightings=BIGINT,
    first_seen=TIMESTAMP,
    answered_at=TIMESTAMP,
    first_views=make_schema(_SNAPSHOT_SORT_KEY, view_count=INT),
    last_views=make_schema(_SNAPSHOT_SORT_KEY, view_count=INT),
    latest=make_schema(_SNAPSHOT_SORT_KEY, is_answered=BOOLEAN),
)


class NewQuestions(Stream):
    """Appends questions to the feed unless they are already in it or in the stored table."""

    name = "new_questions"

    def writer(self) -> DataStreamWriter:
        items_df = extract_question_items(self.documents("question_responses"))
        unused_cols = ("tags", "view_count", "answer_count", "score", "is_answered")
        return self.each_batch(items_df.drop(*unused_cols), self._write)

    def _known_ids(self, items_df: DataFrame) -> DataFrame:
        """Return the ids in the stored table or the feed within the id range of ``items_df``.

        Ids increase over time and polling fetches the newest questions, so Parquet predicate
        pushdown skips most other rows.
        """
        min_id, max_id = items_df.agg(
            F.min("question_id"), F.max("question_id")
        ).first()
        stored_df = open_table(self.spark, self.data_dir, "stored_questions").read()
        known_ids_df = stored_df.select("question_id").union(
            self.result().select("question_id")
        )
        return known_ids_df.where(F.col("question_id").between(min_id, max_id))

    def _write(self, batch_df: DataFrame, load: LoadId) -> None:
        feed = self.table("feed", _FEED)
        feed.compact()
        with cached(batch_df):
            self.quarantine().update(to_quarantine_rows(batch_df), load)
            items_df = (
                filter_accepted(batch_df)
                .withColumnRenamed("request_key", "tag")
                .fillna({"title": ""})
            )
            items_df = items_df.select(
                "question_id", "creation_date", "title", "tag", *ITEM_ORDER
            )
            earliest_df = earliest_per_key(items_df, ["question_id"], ITEM_ORDER)
            feed.append(
                find_new_rows(earliest_df, self._known_ids(items_df), "question_id"),
                load,
            )

    def result(self) -> DataFrame:
        return self.table("feed", _FEED).read()


def _extract_daily_facts(snapshots_df: DataFrame) -> DataFrame:
    """Explode each snapshot into snapshot, question and optional answered facts by tag and day."""

    def build_fact(kind: str, id_col: str, is_late: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.col(id_col).alias("id"), is_late.alias("late")
        )

    facts = F.array(
        build_fact("snapshot", "snapshot_id", is_late_arrival()),
        build_fact("question", "question_id", F.lit(False)),
        F.when(
            F.col("is_answered"), build_fact("answered", "question_id", F.lit(False))
        ),
    )
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    return snapshots_df.select("tag", fetch_date, F.inline(F.array_compact(facts)))


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _DAILY_COUNTS.names[2:]]
    return rows.groupBy("tag", "fetch_date").agg(*sum_exprs)


class DailyTagCounts(StatefulStream):
    """Counts deduplicated facts per tag and day. Late snapshots count toward their fetch date."""

    name = "daily_tag_counts"

    def _counts(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.table("counts", _DAILY_COUNTS), _sum_daily_counts)

    def writer(self) -> DataStreamWriter:
        facts_df = _extract_daily_facts(self.landed("question_snapshots"))
        deduplicated_df = deduplicate_stream(
            facts_df, ["tag", "fetch_date", "kind", "id"]
        )
        conditions = {
            kind: F.col("kind") == kind for kind in ("snapshot", "question", "answered")
        }
        conditions["late"] = F.col("late")
        indicators = {
            f"{kind}_count": indicator(condition)
            for kind, condition in conditions.items()
        }
        return self.merge_into(deduplicated_df.withColumns(indicators), self._counts())

    def result(self) -> DataFrame:
        return self._counts().read()


def _to_progress_rows(snapshots_df: DataFrame) -> DataFrame:
    fetched_at = F.col("fetched_at")
    views = F.when(F.isnotnull("view_count"), F.struct(*SNAPSHOT_ORDER, "view_count"))
    return snapshots_df.select(
        "question_id",
        F.lit(1).alias("sightings"),
        fetched_at.alias("first_seen"),
        F.when(F.col("is_answered"), fetched_at).alias("answered_at"),
        views.alias("first_views"),
        views.alias("last_views"),
        F.struct(*SNAPSHOT_ORDER, "is_answered").alias("latest"),
    )


def _merge_progress(parts: DataFrame) -> DataFrame:
    return parts.groupBy("question_id").agg(
        F.sum("sightings").alias("sightings"),
        *(
            F.min(name).alias(name)
            for name in ("first_seen", "answered_at", "first_views")
        ),
        *(F.max(name).alias(name) for name in ("last_views", "latest")),
    )


class QuestionProgress(StatefulStream):
    """Reduces new snapshots to per-question partial aggregates that can be merged in any order."""

    name = "question_progress"

    def _progress(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.table("progress", _PROGRESS), _merge_progress)

    def writer(self) -> DataStreamWriter:
        columns = ("question_id", "is_answered", "view_count", *SNAPSHOT_ORDER)
        snapshots_df = (
            self.landed("question_snapshots")
            .select(*columns)
            .fillna({"is_answered": False})
        )
        deduplicated_df = deduplicate_stream(snapshots_df, ["snapshot_id"])
        return self.merge_into(_to_progress_rows(deduplicated_df), self._progress())

    def result(self) -> DataFrame:
        progress_df = self._progress().read()
        views_gained = F.col("last_views.view_count").cast("bigint") - F.col(
            "first_views.view_count"
        )
        return progress_df.select(
            "question_id",
            "sightings",
            "first_seen",
            F.col("latest.fetched_at").alias("last_seen"),
            "answered_at",
            views_gained.alias("views_gained"),
            "latest.is_answered",
        )


def stream_new_questions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Build a feed of questions not in the stored table, emitting each once on first arrival."""
    return NewQuestions(spark, data_dir, out_dir, pace).run()


def stream_daily_tag_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count polled snapshots and distinct questions per tag and day.

    ``late_count`` is the number of snapshots that arrived more than 24 hours after being fetched.
    """
    return DailyTagCounts(spark, data_dir, out_dir, pace).run()


def stream_question_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track each question's first-seen, last-seen and answered timestamps, and its views gained."""
    return QuestionProgress(spark, data_dir, out_dir, pace).run()
