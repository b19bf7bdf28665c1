"""Expose tables as named views for SQL queries and dashboard tools."""

from __future__ import annotations

from pyspark.sql import SparkSession

from devpulse import schemas
from devpulse.sources.tables import open_table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> None:
    """Register a temporary view for every known table that exists."""
    for name in schemas.TABLES:
        table = open_table(spark, data_dir, name, out_dir)
        if table.exists():
            table.read().createOrReplaceTempView(name)


def publish_views(
    spark: SparkSession, database: str, data_dir: str, out_dir: str | None = None
) -> None:
    """Create or replace catalog views in ``database`` over the stored tables' current files.

    Tools that share the catalog can then query the tables without this library. No data is copied,
    and each view switches atomically from one version to the next.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, schema in schemas.STORED_TABLES.items():
        columns = ", ".join(map(_quote_identifier, schema.names))
        view_query = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{_quote_identifier(folder)}"
            for folder in open_table(spark, data_dir, name, out_dir).version.folders
        )
        if view_query:
            spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {view_query}"
            )
