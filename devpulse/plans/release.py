"""Publish the tables for dashboard tools as one consistent release of CSV files.

Each release is a new directory with a manifest and one subdirectory per table. It becomes current
only after its files are read back and verified against the source tables, so readers see either
the complete new release or the previous one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.functions.columns import coalesce_zero
from devpulse.functions.metrics import WIDE_INTEGER
from devpulse.plans import dashboard
from devpulse.plans.run import JobStatus, Run
from devpulse.schemas import BIGINT, TEXT
from devpulse.session import materialize
from devpulse.sources.csv_files import read_csv, write_csv
from devpulse.sources.versions import VersionedFolder

MANIFEST = schemas.make_schema(
    table_name=TEXT,
    column_name=TEXT,
    row_count=BIGINT,
    null_count=BIGINT,
    text_length=BIGINT,
)


class ReleaseVerificationError(RuntimeError):
    """Raised when the exported files do not match their source table."""


def _checksum(schema: StructType) -> Column:
    """Return an aggregate checksum over all values that is independent of row order."""
    hash_inputs = (
        expr for name in schema.names for expr in (F.isnull(name), F.col(name))
    )
    return coalesce_zero(F.sum(F.xxhash64(*hash_inputs).cast(WIDE_INTEGER))).alias(
        "checksum"
    )


def _column_stats(schema: StructType) -> Column:
    """Return an aggregate expression that builds one manifest entry per column."""
    entries = (
        F.struct(
            F.lit(field.name),
            F.count("*"),
            F.count_if(F.isnull(field.name)),
            (
                coalesce_zero(F.sum(F.length(field.name)))
                if field.dataType == TEXT
                else F.lit(None)
            ),
        ).cast(MANIFEST[1:])
        for field in schema
    )
    return F.array(*entries).alias("columns")


class ReleaseStore(VersionedFolder):
    """Versioned releases under ``path``. The most recently published release is current."""

    def read(self, name: str) -> DataFrame:
        """Read a table or the ``manifest`` from the current release."""
        schema = MANIFEST if name == "manifest" else schemas.TABLES[name]
        return read_csv(
            self.spark, [f"{folder}/{name}" for folder in self.version.folders], schema
        )

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write and verify ``tables``, then publish them as the current release."""
        folder = self.new_folder()
        entries = [
            self._write(name, rows, f"{folder}/{name}") for name, rows in tables.items()
        ]
        write_csv(reduce(DataFrame.union, entries).coalesce(1), f"{folder}/manifest")
        self.publish([], [folder])

    def _write(self, name: str, rows: DataFrame, folder: str) -> DataFrame:
        """Write one table, verify its checksum and return its manifest entries."""
        schema = schemas.TABLES[name]
        observation = Observation()
        empty_to_null = {
            f.name: F.nullif(f.name, F.lit("")) for f in schema if f.dataType == TEXT
        }
        write_csv(
            rows.to(schema)
            .withColumns(empty_to_null)
            .observe(observation, _checksum(schema)),
            folder,
        )
        exported = read_csv(self.spark, [folder], schema)
        stats = materialize(exported.agg(_checksum(schema), _column_stats(schema)))
        if stats.first()["checksum"] != observation.get["checksum"]:
            raise ReleaseVerificationError(
                f"The files in {folder} differ from the table {name}"
            )
        return stats.select(F.lit(name).alias("table_name"), F.inline("columns"))


def open_release_store(run: Run) -> ReleaseStore:
    """Open the release store at ``<out_dir>/release``."""
    return ReleaseStore(run.spark, f"{run.out_dir}/release")


def publish_release(run: Run) -> JobStatus:
    """Publish a snapshot of the four loaded tables and a dashboard built from the same snapshot."""
    tables = {name: run.table(name).read_ready() for name in schemas.KEYS}
    tables["dashboard"] = dashboard.literal_dashboard(
        *map(tables.get, dashboard.INPUTS)
    )
    open_release_store(run).replace(tables)
    return JobStatus.LOADED


def job_publish_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all five tables as one verified release of CSV files, and return its manifest.

    The manifest has row, null and character counts per column. Empty strings are written as null.
    """
    run = Run.start(spark, data_dir, out_dir)
    publish_release(run)
    return open_release_store(run).read("manifest")
