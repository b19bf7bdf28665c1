"""Search responses stored as JSON files, partitioned by requested language."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse import schemas
from devpulse.sources.responses import is_ok
from devpulse.sources.tables import create_empty_df
from devpulse.sources.versions import VersionedFolder

_LINE_SCHEMA = schemas.make_schema(
    response_id=schemas.BIGINT, body=schemas.TEXT, language=schemas.TEXT
)


class SearchFiles(VersionedFolder):
    """A JSON Lines dataset of ``response_id`` and ``body``, partitioned by ``language``.

    The body is stored as a raw string so that a truncated document cannot corrupt adjacent
    records. Global searches have a null language and go to Spark's default partition.
    """

    def replace(self, searches_df: DataFrame) -> None:
        """Overwrite the dataset with the deduplicated successful responses that have a body."""
        folder = self.new_folder()
        df = (
            searches_df.where(is_ok() & F.isnotnull("body"))
            .select(*_LINE_SCHEMA.names)
            .distinct()
        )
        df.hint("rebalance", "language").write.partitionBy("language").json(folder)
        self.publish([], [folder])

    def read(self, language: str | None = None) -> DataFrame:
        """Read all responses or one ``language`` partition. The result is empty if no files exist."""
        if not self.version.folders:
            return create_empty_df(self.spark, _LINE_SCHEMA)
        df = self.spark.read.schema(_LINE_SCHEMA).json(
            self.version.folders, mode="FAILFAST"
        )
        return df if language is None else df.where(F.col("language") == language)
