"""Parquet tables with a declared schema and atomic, idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse import schemas
from devpulse.operators.constraints import require_unique_key
from devpulse.operators.merge import find_new_rows, upsert_preserving_ids
from devpulse.operators.ranking import with_sequential_ids
from devpulse.sources import files
from devpulse.sources.versions import LoadId, Version, VersionedFolder

# Number of data folders at which small folders are compacted into one.
MAX_FOLDERS = 16

# Minimum size at which a single-file source is repartitioned for parsing. Files with at least one
# block per core are already read in parallel and are not repartitioned.
SPREAD_FROM_BYTES = 2**20
_BLOCK_BYTES = 128 * 2**20

# Namespaces loads inherited from the origin table, so the same jobs can still load this table.
_ORIGIN_PREFIX = "origin:"


class TableNotReady(RuntimeError):
    """Raised when an input table is missing or is still being written."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table(VersionedFolder):
    """A versioned Parquet table stored under ``path``.

    ``seed`` points to plain Parquet data that provides the initial rows. If ``origin`` is set, the
    table starts from that table's current rows instead, and the first write pins that snapshot.
    Both are read in place and never copied or modified. If ``key`` is set, a write that would
    produce null or duplicate keys fails before it is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        seed: str | None = None,
        origin: Table | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema.toNullable()
        self.key = key
        self.seed = origin.seed if origin else seed
        self.origin = origin

    def initial_version(self) -> Version:
        if not self.origin:
            return Version(folders=self._seed_folders())
        loads = {
            _ORIGIN_PREFIX + writer: load
            for writer, load in self.origin.version.loads.items()
        }
        return Version(0, self.origin.version.folders, loads)

    def exists(self) -> bool:
        """Return whether the table has initial data or has been written to."""
        return bool(self.version.folders) or self.was_written()

    def was_written(self) -> bool:
        """Return whether the table or its origin has a committed write."""
        return bool(self.version.number or self.origin and self.origin.was_written())

    def last_loads(self) -> dict[str, int]:
        """Return the highest committed load number per writer, including the origin's loads."""
        loads = sorted(
            (load["number"], writer) for writer, load in self.version.loads.items()
        )
        return {writer.removeprefix(_ORIGIN_PREFIX): number for number, writer in loads}

    def read(self) -> DataFrame:
        """Return an immutable snapshot of the table, which is empty if the table does not exist."""
        return self._read(self.version.folders)

    def read_ready(self) -> DataFrame:
        """Read the table, raising ``TableNotReady`` if it is missing or partially written."""
        if not self.exists():
            raise TableNotReady(f"There is no table at {self.seed or self.path}")
        if not self.was_written() and files.exists(
            self.spark, f"{self.seed}/_temporary"
        ):
            raise TableNotReady(f"A write to {self.seed} has not finished")
        return self.read()

    def read_as_written(self) -> DataFrame:
        """Read the table using the merged schema of its files instead of the declared schema."""
        declared_df = self.read_ready()
        folders = self.version.folders
        return (
            self.spark.read.parquet(*folders, mergeSchema=True)
            if folders
            else declared_df
        )

    def read_seed(self) -> DataFrame:
        """Read the seed data, ignoring all writes to this table or its origin."""
        return self._read(self._seed_folders())

    def read_load(self, load: LoadId) -> DataFrame:
        """Read the rows written by ``load``."""
        return self._read(self.version.loads[load.writer]["folders"])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish([], [])

    def append(self, rows: DataFrame, *loads: LoadId) -> None:
        """Append ``rows``, unless all ``loads`` are already committed."""
        self._write(rows, self.version.folders, loads)

    def insert_new(self, rows: DataFrame, load: LoadId) -> None:
        """Insert the ``rows`` with new keys, unless ``load`` is already committed."""
        if self.has(load):
            return
        folder = self.new_folder()
        find_new_rows(rows, self.read(), self.key).to(self.schema).write.parquet(folder)
        # The join rules out key conflicts, so existing rows only need validating on the first write.
        unvalidated_folders = [] if self.was_written() else self.version.folders
        require_unique_key(self._read([*unvalidated_folders, folder]), self.key)
        self.publish(self.version.folders, [folder], [load])

    def upsert(self, rows: DataFrame, order_by: Sequence[str], *loads: LoadId) -> None:
        """Upsert ``rows`` by key, unless all ``loads`` are already committed.

        Existing keys keep their ``id``, and new keys get sequential ids sorted by ``order_by``.
        A single join scans the table once. Its output is partitioned into new and existing rows,
        so only the new rows are rewritten to assign ids.
        """
        if self._has_all(loads):
            return
        merged_dir = self.new_folder()
        inserts_dir = self.new_folder()
        observation = Observation()
        merged_df = upsert_preserving_ids(self.read(), rows, self.key).to(self.schema)
        merged_df = merged_df.observe(
            observation, F.max("id").alias("last")
        ).withColumn("new", F.isnull("id"))
        merged_df.write.partitionBy("new").parquet(merged_dir)
        partitions = {
            name: [f"{merged_dir}/{name}"]
            for name in files.list_names(self.spark, merged_dir)
        }

        new_rows_df = self._read(partitions.get("new=true", [])).drop("id")
        inserts_df = with_sequential_ids(
            new_rows_df, order_by, F.lit(observation.get["last"] or 0)
        )
        inserts_df.to(self.schema).write.parquet(inserts_dir)
        folders = [*partitions.get("new=false", []), inserts_dir]
        require_unique_key(self._read(folders), self.key)
        self.publish([], folders, loads)

    def replace(self, rows: DataFrame, *loads: LoadId) -> None:
        """Overwrite the table with ``rows``, unless all ``loads`` are already committed.

        ``rows`` may be derived from the table itself.
        """
        self._write(rows, [], loads)

    def replace_partitions(
        self, rows: DataFrame, partition_col: str, rebalance: bool = True
    ) -> None:
        """Overwrite only the partitions whose ``partition_col`` values appear in ``rows``.

        ``partition_col`` only names the folders and is not part of the table schema. Rebalancing
        splits large partitions across tasks and files, and coalesces small ones into one task.
        Disable ``rebalance`` to skip that shuffle if the input is already evenly range-partitioned
        by ``partition_col``.
        """
        folder = self.new_folder()
        rows = rows.to(StructType([*self.schema, rows.schema[partition_col]]))
        if rebalance:
            rows = rows.hint("rebalance", partition_col)
        rows.write.partitionBy(partition_col).parquet(folder)
        partitions = files.list_names(self.spark, folder)
        retained_folders = [
            path
            for path in self.version.folders
            if path.split("/")[-1] not in partitions
        ]
        self.publish(retained_folders, [f"{folder}/{name}" for name in partitions])

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the newest folders into one, applying ``transform`` to their rows.

        Does nothing below ``MAX_FOLDERS`` folders. Older folders are skipped while they are larger
        than all later ones combined, which limits write amplification as the table grows.
        """
        folders = self.version.folders
        if len(folders) < MAX_FOLDERS:
            return
        sizes = [files.size(self.spark, folder) for folder in folders]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_indices, len(folders) - 2)
        self._write(transform(self._read(folders[start:])), folders[:start], [])

    def _write(
        self, rows: DataFrame, kept: Sequence[str], loads: Sequence[LoadId]
    ) -> None:
        if self._has_all(loads):
            return
        folder = self.new_folder()
        rows.to(self.schema).write.parquet(folder)
        if self.key:
            require_unique_key(self._read([*kept, folder]), self.key)
        self.publish(kept, [folder], loads)

    def _has_all(self, loads: Sequence[LoadId]) -> bool:
        return bool(loads) and all(map(self.has, loads))

    def _seed_folders(self) -> list[str]:
        if self.seed and files.exists(self.spark, self.seed):
            return [files.qualify_path(self.spark, self.seed)]
        return []

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a table's plain Parquet source (file or folder) in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def open_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out_dir: str | None = None,
    schema: StructType | None = None,
) -> Table:
    """Open the known table at ``<data_dir>/<name>``, seeded from ``<data_dir>/<name>.parquet``.

    With a different ``out_dir``, the table is stored there and starts from the current version in
    ``data_dir``. ``schema`` may extend the declared schema; the extra columns are null in rows
    written without them.
    """
    schema = schema or schemas.TABLES[name]
    key = schemas.KEYS.get(name)
    table = Table(
        spark, f"{data_dir}/{name}", schema, key, seed=source_path(data_dir, name)
    )
    if not out_dir or files.qualify_path(spark, f"{out_dir}/{name}") == table.path:
        return table
    return Table(spark, f"{out_dir}/{name}", schema, key, origin=table)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current version of a known table in ``data_dir`` using its declared schema."""
    table = open_table(spark, data_dir, name)
    return (
        table.read()
        if name in schemas.LANDED_TABLES and table.exists()
        else table.read_ready()
    )


def repartition_for_parsing(rows: DataFrame, path: str) -> DataFrame:
    """Repartition ``rows`` read from ``path``, but only if most cores would otherwise be idle.

    Documents compress well and tasks read whole row groups, so a single file can leave one task
    parsing gigabytes of text.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    file_size = files.size(spark, path) if files.is_file(spark, path) else 0
    return (
        rows.repartition(num_cores)
        if SPREAD_FROM_BYTES <= file_size < num_cores * _BLOCK_BYTES
        else rows
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, repartitioning if needed to parse its text in parallel."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), source_path(data_dir, name)
    )
