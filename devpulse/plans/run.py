"""Run context: input and output locations, and the run id that makes retries idempotent."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.session import new_scratch_path
from devpulse.sources import files
from devpulse.sources.csv_files import CsvFolder
from devpulse.sources.tables import (
    Table,
    open_table,
    source_path,
    repartition_for_parsing,
)
from devpulse.sources.versions import LoadId

logger = logging.getLogger(__name__)


class JobStatus(StrEnum):
    """Final job status. A job is skipped if it has no usable input or an upstream job failed."""

    LOADED = "loaded"
    REPEATED = "already loaded"
    SKIPPED = "skipped"
    FAILED = "failed"


class RunMismatch(ValueError):
    """Raised when a run id is reused with a different date range."""


def make_load_id(job: str, run_id: str) -> LoadId:
    """Build the idempotency key that a table records when ``job`` loads it in a run."""
    return LoadId(f"{job}/{run_id}")


@dataclass(frozen=True)
class Run:
    """A pipeline run that reads from ``data_dir`` and writes to ``out_dir``, which may be the same.

    A job loads its table at most once per ``run_id``, so an interrupted run can be resumed by
    restarting it with the same id. ``first_day`` and ``last_day`` filter the landed responses by
    ``run_date``, which lets scheduled runs read incrementally.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str
    run_id: str
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"A run id must be usable as a folder name, unlike {self.run_id!r}"
            )

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        run_id: str | None = None,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> Run:
        """Create a run, writing to a new scratch directory by default.

        The default run id combines today's UTC date with the run's date range, if any.
        """
        out_dir = out_dir or new_scratch_path(spark, "run")
        suffix = (
            f"_{first_day or 'start'}_{last_day or 'end'}"
            if first_day or last_day
            else ""
        )
        run_id = run_id or f"{datetime.now(UTC).date()}{suffix}"
        return cls(spark, data_dir, out_dir, run_id, first_day, last_day)

    def claim_days(self) -> None:
        """Record the date range for this run id, or verify that it matches the recorded one.

        Reusing the id with a different range would make its jobs appear already loaded.
        """
        path = f"{self.folder}/days"
        date_range = f"{self.first_day or 'the start'} to {self.last_day or 'the end'}"
        if not files.exists(self.spark, path):
            files.create_text_atomically(self.spark, path, date_range)
        elif (recorded := files.read_text(self.spark, path)) != date_range:
            raise RunMismatch(
                f"Run {self.run_id} reads from {recorded}, not from {date_range}"
            )

    @property
    def folder(self) -> str:
        """The directory for this run's extracts, rejects and reports."""
        return f"{self.out_dir}/runs/{self.run_id}"

    def landed(self, name: str) -> DataFrame:
        """Read a landed table filtered to the run's date range. A missing table reads as empty."""
        table = open_table(self.spark, self.data_dir, name)
        if not table.exists():
            logger.warning("Nothing has landed at %s", table.seed)
        df = table.read()
        if self.first_day and "run_date" in table.schema.names:
            df = df.where(F.col("run_date") >= self.first_day)
        if self.last_day and "run_date" in table.schema.names:
            df = df.where(F.col("run_date") <= self.last_day)
        return df

    def documents(self, name: str) -> DataFrame:
        """Read a table like ``landed``, repartitioned for jobs that parse every row."""
        return repartition_for_parsing(
            self.landed(name), source_path(self.data_dir, name)
        )

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Open a stored table, seeded with its current rows in ``data_dir``."""
        return open_table(self.spark, self.data_dir, name, self.out_dir, schema)

    def output(self, name: str, schema: StructType) -> Table:
        """Open an output table that only this library writes to."""
        return Table(self.spark, f"{self.out_dir}/{name}", schema)

    def load(self, job: str) -> LoadId:
        """Return the id of the single load that ``job`` may perform in this run."""
        self.claim_days()
        return make_load_id(job, self.run_id)

    def quarantine(self, job: str, schema: StructType = schemas.QUARANTINE) -> Table:
        """Open the quarantine table for records that ``job`` rejected in this run."""
        return Table(self.spark, f"{self.folder}/{job}/rejects", schema)

    def reject_counts(self, job: str) -> dict[str, int]:
        """Count the records ``job`` rejected in this run by reason, a low-cardinality column."""
        reasons = self.quarantine(
            job, schemas.select_fields(schemas.QUARANTINE, "reason")
        ).read()
        return dict(sorted(reasons.groupBy("reason").count().collect()))

    def hand_off(self, job: str, schema: StructType) -> CsvFolder:
        """Return the staging CSV extract from which ``job`` loads its table in this run."""
        return CsvFolder(self.spark, f"{self.folder}/{job}/extract", schema)
