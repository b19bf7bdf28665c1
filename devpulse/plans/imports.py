"""Import a table from an external system as seed data for the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from devpulse.operators.constraints import require_unique_key
from devpulse.session import materialize
from devpulse.sources.csv_files import read_csv_by_name
from devpulse.sources.tables import open_table


def import_table(
    spark: SparkSession, data_dir: str, table_name: str, csv_path: str
) -> None:
    """Create ``table_name`` from a CSV dump with a header.

    Fails without writing if the table already exists, a value does not match its column type or
    the key constraint is violated.
    """
    table = open_table(spark, data_dir, table_name)
    if table.exists():
        raise FileExistsError(f"There already is a table {table_name} in {data_dir}")
    df = materialize(read_csv_by_name(spark, csv_path, table.schema))
    if table.key:
        require_unique_key(df, table.key)
    df.write.parquet(table.seed)
