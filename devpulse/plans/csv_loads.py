"""Standalone load steps of the weekly jobs, for externally produced CSV extracts.

An extract is a file or a directory of files, each with a header and no ID column. Records are
ordered by file name, then by position within the file. Strings are preserved verbatim and no values
are recomputed. Rejected records go to the run's quarantine, with the first invalid field as the
reason.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.functions.columns import prevent_inlining, coalesce_zero
from devpulse.operators.ranking import get_max_id, with_sequential_ids
from devpulse.operators.selection import earliest_per_key, latest_per_key
from devpulse.plans.repo_activity import ID_ORDER
from devpulse.plans.run import JobStatus, Run
from devpulse.session import materialize_with_metrics
from devpulse.sources import files
from devpulse.sources.csv_files import read_csv_as_strings
from devpulse.sources.csv_records import BAD_RECORD, parse_value
from devpulse.sources.responses import filter_accepted
from devpulse.sources.tables import Table, TableNotReady
from devpulse.sources.versions import LoadId

REJECTS = schemas.make_schema(
    file=schemas.TEXT, reason=schemas.TEXT, record=schemas.TEXT
)

_RECORD_ORDER = ("file", "position")


class CsvLoad(ABC):
    """Base class for loading a CSV extract into a table. A run loads the same files at most once."""

    table: str
    columns: StructType
    by_name = True

    def __init__(self, run: Run, csv_path: str):
        self.run = run
        self.csv_path = csv_path

    @abstractmethod
    def write(self, table: Table, records: DataFrame, load_id: LoadId) -> None:
        """Atomically write the accepted ``records`` to ``table``."""

    def is_bad(self, name: str, raw_value: Column, parsed_value: Column) -> Column:
        """Return whether a field is invalid. Only ``language`` and ``last_updated`` are nullable."""
        return parsed_value.isNull() & F.lit(name not in ("language", "last_updated"))

    def without_extract(self) -> JobStatus:
        """Handle a missing extract. Raises ``TableNotReady`` by default."""
        raise TableNotReady(f"There is no extract at {self.csv_path}")

    @cached_property
    def job(self) -> str:
        """The job name within the run, including a fingerprint of the extract's file metadata."""
        spark, fingerprint = self.run.spark, 0
        if files.exists(spark, self.csv_path):
            file_listing = spark.read.load(self.csv_path, format="binaryFile")
            file_hash = F.xxhash64("path", "length", "modificationTime")
            (fingerprint,) = file_listing.agg(
                coalesce_zero(F.bit_xor(file_hash))
            ).first()
        return f"{self.table}_csv_{fingerprint % 2**64:016x}"

    def load(self) -> JobStatus:
        """Validate the records, quarantine the invalid ones and write the rest."""
        if not files.exists(self.run.spark, self.csv_path):
            return self.without_extract()
        table = self.run.table(self.table)
        load_id = self.run.load(self.job)
        if table.has(load_id):
            return JobStatus.REPEATED
        valid_count = F.count_if(F.isnull("reason"))
        records, metrics = materialize_with_metrics(self._judged(), good=valid_count)
        self.run.quarantine(self.job, REJECTS).replace(
            records.where(F.isnotnull("reason"))
        )
        table.create()
        if not metrics["good"]:
            return JobStatus.SKIPPED
        self.write(
            table, filter_accepted(records).select(*_RECORD_ORDER, "values.*"), load_id
        )
        return JobStatus.LOADED

    def _judged(self) -> DataFrame:
        column_names = self.columns.names
        raw_records = read_csv_as_strings(
            self.run.spark, self.csv_path, column_names, self.by_name
        )
        parsed_values = (
            parse_value(F.col(f.name), f.dataType).alias(f.name) for f in self.columns
        )
        reason = F.when(F.isnotnull("malformed"), BAD_RECORD)
        for name in column_names:
            reason = reason.when(
                self.is_bad(name, F.col(name), F.col("values")[name]), name
            )
        serialized_record = F.coalesce("malformed", F.to_json(F.struct(*column_names)))
        return (
            raw_records.withColumn("values", prevent_inlining(F.struct(*parsed_values)))
            .withColumn("reason", reason)
            .withColumn("record", F.when(F.isnotnull("reason"), serialized_record))
            .select(*_RECORD_ORDER, "values", "reason", "record")
        )


class PopularCsvLoad(CsvLoad):
    """Inserts the first accepted record for each repository name not already in the table."""

    table = "stored_popular"
    columns = schemas.POPULAR

    def write(self, table: Table, records: DataFrame, load_id: LoadId) -> None:
        table.insert_new(earliest_per_key(records, ["name"], _RECORD_ORDER), load_id)


class ActivityCsvLoad(CsvLoad):
    """Upserts each repository's last accepted record regardless of date, preserving existing IDs."""

    table = "stored_repos"
    columns = schemas.REPO_ANALYSIS

    def without_extract(self) -> JobStatus:
        """Ensure the table exists and skip the load, as a week with no results has no extract."""
        self.run.table(self.table).create()
        return JobStatus.SKIPPED

    def write(self, table: Table, records: DataFrame, load_id: LoadId) -> None:
        table.upsert(
            latest_per_key(records, ["repository"], _RECORD_ORDER), ID_ORDER, load_id
        )


class CorrelationCsvLoad(CsvLoad):
    """Appends all accepted records with IDs in input order. Columns are matched by position."""

    table = "correlation_history"
    columns = schemas.CORRELATION
    by_name = False

    def is_bad(self, name: str, raw_value: Column, parsed_value: Column) -> Column:
        """Return whether a non-null value failed to parse. All fields are nullable."""
        return raw_value.isNotNull() & parsed_value.isNull()

    def write(self, table: Table, records: DataFrame, load_id: LoadId) -> None:
        table.append(
            with_sequential_ids(records, _RECORD_ORDER, get_max_id(table.read())),
            load_id,
        )


CSV_LOADS = {
    loader_cls.table: loader_cls
    for loader_cls in (PopularCsvLoad, ActivityCsvLoad, CorrelationCsvLoad)
}
