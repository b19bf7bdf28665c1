"""Ingest the raw API responses fetched from the two services.

The fetcher writes JSON Lines files to ``<inbox>/<table>/``, one line per HTTP response, with fields
matching that table's columns. ``body`` may be a string or a nested JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from devpulse import schemas
from devpulse.session import cached
from devpulse.sources import files
from devpulse.sources.responses import (
    SEARCHES,
    SOURCES,
    ResponseSource,
    filter_accepted,
    has_root_type,
    parse_bodies,
    to_quarantine_rows,
)
from devpulse.sources.tables import open_table, source_path
from devpulse.sources.versions import LoadId
from devpulse.streaming.runner import Pace, Stream


def parse_lines(lines_df: DataFrame, source: ResponseSource) -> DataFrame:
    """Parse each ``line`` into a response, setting a rejection ``reason`` for invalid lines."""
    required_cols = ["response_id", "run_date", "fetched_at", "status"]
    if source is not SEARCHES:
        required_cols.append(source.request_column)
    null_checks = [
        F.when(F.isnull(f"doc.{name}"), f"missing_{name}") for name in required_cols
    ]
    reason = F.coalesce(F.when(~has_root_type("object"), "unreadable"), *null_checks)
    parsed_df = parse_bodies(
        lines_df.select(F.col("line").alias("body")), schemas.TABLES[source.table]
    )
    return parsed_df.select(
        "doc.*",
        F.lit(source.table).alias("source_table"),
        F.col("doc")[source.request_column].alias("request_key"),
        F.lit(None).cast("int").alias("item_index"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("payload"),
    )


class LandingStream(Stream):
    """Appends responses from a table's inbox to that table, partitioned by ``run_date``.

    Delivery is at-least-once: a batch replayed after a restart may be written twice. All
    downstream jobs tolerate these duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        data_dir: str,
        source: ResponseSource,
        trigger_config: Pace,
    ):
        self.name = f"landing_{source.table}"
        super().__init__(spark, data_dir, data_dir, trigger_config)
        self.inbox = f"{inbox}/{source.table}"
        self.source = source

    def writer(self) -> DataStreamWriter:
        lines_df = self.reader(schemas.make_schema(line=schemas.TEXT)).text(self.inbox)
        return self.each_batch(parse_lines(lines_df, self.source), self._write)

    def _write(self, batch_df: DataFrame, load: LoadId) -> None:
        table_name = self.source.table
        with cached(batch_df):
            self.quarantine().update(to_quarantine_rows(batch_df), load)
            responses_df = filter_accepted(batch_df).select(
                *schemas.TABLES[table_name].names
            )
            responses_df.write.parquet(
                source_path(self.data_dir, table_name), "append", ["run_date"]
            )

    def result(self) -> DataFrame:
        return open_table(self.spark, self.data_dir, self.source.table).read()


def land_responses(spark: SparkSession, inbox: str, data_dir: str) -> None:
    """Ingest new files from ``inbox``. Processed files are left in place and not read again."""
    for source in SOURCES:
        stream = LandingStream(spark, inbox, data_dir, source, Pace())
        if files.exists(spark, stream.inbox):
            stream.run()
