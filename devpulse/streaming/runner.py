"""Base classes that manage sources, checkpoints and output tables for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.session import new_scratch_path, temporary_settings
from devpulse.sources import files
from devpulse.sources.tables import (
    Table,
    open_table,
    source_path,
    repartition_for_parsing,
)
from devpulse.sources.versions import LoadId
from devpulse.streaming.state import MergeOnReadTable

# RocksDB keeps state on executor disks and in the checkpoint, so it is not limited by heap size.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval.

    Without an ``interval`` such as '10 minutes', a stream processes all available data and stops.
    ``files_per_batch`` overrides ``bytes_per_batch``.

    ``state_partitions`` cannot be changed after the first start of a stateful stream. It defaults
    to the session's ``spark.sql.shuffle.partitions``.
    """

    bytes_per_batch: int = 256 * 2**30
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


class Stream(ABC):
    """A named streaming job that stores its checkpoint and tables under ``<out_dir>/<name>``.

    When restarted with the same ``out_dir``, it resumes from the checkpoint. Any session can read
    its ``result``, even while it is running.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        trigger_config: Pace = Pace(),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = f"{out_dir or new_scratch_path(spark, 'stream')}/{self.name}"
        self.pace = trigger_config

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def settings(self) -> dict[str, str]:
        """Return the Spark configuration overrides for this stream."""
        return {}

    def start(self) -> StreamingQuery:
        """Start the stream in the background."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        with temporary_settings(self.spark, self.settings()):
            return writer.start()

    def run(self) -> DataFrame:
        """Run the stream until it terminates and return its result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def reader(self, schema: StructType) -> DataStreamReader:
        """Return a file stream reader with the configured micro-batch size limit."""
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.pace.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.pace.bytes_per_batch)

    def landed(self, name: str) -> DataFrame:
        """Read a landing table as a stream using its declared schema."""
        path = source_path(self.data_dir, name)
        if files.is_file(self.spark, path):
            # Spark only streams from directories and globs, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return self.reader(schemas.TABLES[name]).parquet(path)

    def documents(self, name: str) -> DataFrame:
        """Stream a table like ``landed``, repartitioning if needed to parse its text in parallel."""
        return repartition_for_parsing(
            self.landed(name), source_path(self.data_dir, name)
        )

    def table(self, name: str, schema: StructType, seed: str | None = None) -> Table:
        """Open an output table, optionally seeded from the current rows of the ``seed`` table."""
        origin = open_table(self.spark, self.data_dir, seed) if seed else None
        return Table(self.spark, f"{self.folder}/{name}", schema, origin=origin)

    def quarantine(self) -> MergeOnReadTable:
        """Return the quarantine table of records rejected by this stream."""
        return MergeOnReadTable(
            self.table("rejects", schemas.QUARANTINE), lambda df: df.distinct()
        )

    def each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, LoadId], None]
    ) -> DataStreamWriter:
        """Call ``write_batch`` on each micro-batch with a load id that lets tables skip replays."""
        return df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, LoadId(self.name, batch_id)
            )
        )


class StatefulStream(Stream):
    """A stream that uses Spark's state store."""

    def settings(self) -> dict[str, str]:
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if self.pace.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.pace.state_partitions)
        return conf

    def merge_into(self, df: DataFrame, target: MergeOnReadTable) -> DataStreamWriter:
        """Merge each micro-batch of ``df`` into ``target`` exactly once."""

        def write_batch(batch_df: DataFrame, load: LoadId) -> None:
            if target.table.has(load):
                # Spark only commits state for evaluated batches, so run replays in full to a no-op sink.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                target.update(batch_df, load)

        return self.each_batch(df, write_batch)
