"""CSV readers and writers that round-trip data losslessly and are compatible with other tools."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from devpulse.operators.constraints import require_columns
from devpulse.sources.tables import create_empty_df
from devpulse.sources.versions import VersionedFolder

# Quotes are escaped by doubling, per RFC 4180. The line separator is LF because with CRLF, Spark
# would also rewrite line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would cause NUL characters to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NESTED_TYPES = (ArrayType, MapType, StructType)

# Multiline CSV files are not splittable, so cap their size to limit the work per read task.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> int:
    """Write ``df`` to a new folder, with a header in each file, and return the row count.

    Nulls are written as empty fields, and empty strings as ``""``. Arrays, maps and structs are
    serialized as JSON.
    """
    nested_cols = (
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    )
    df = df.withColumns({name: F.to_json(F.col(f"`{name}`")) for name in nested_cols})
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.options(
        **_CSV_OPTIONS,
        timestampFormat=_TIME_FORMAT,
        timeZone="UTC",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(folder)
    return observation.get["rows"]


def read_csv(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """Read CSV files by column position, skipping headers and failing on malformed records."""
    if not folders:
        return create_empty_df(spark, schema)
    # Spark reads any field equal to nullValue as null, which by default includes "". Use a random
    # sentinel so that only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(folders)


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_col
    error_message = F.concat(F.lit(f"Column {field.name} cannot hold "), raw_col)
    value = F.coalesce(raw_col.try_cast(field.dataType), F.raise_error(error_message))
    return F.when(F.lower(raw_col) != "nan", value).alias(field.name)


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV files, matching columns by header name in any order.

    Empty fields become null, as does NaN in non-string columns. Any other value that cannot be
    cast fails the read. Timestamps without a time zone use the session time zone.
    """
    options = {
        option: value for option, value in _CSV_OPTIONS.items() if option != "lineSep"
    }
    reader = spark.read.options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    raw_df = reader.csv(path)
    require_columns(raw_df, schema.names)
    return raw_df.select(*map(_cast_field, schema))


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: Sequence[str], by_name: bool
) -> DataFrame:
    """Read external CSV files as strings for downstream validation. Empty fields become null.

    Columns are matched by header if ``by_name`` is set, otherwise by position. ``file`` and
    ``position`` give the record order. ``malformed`` holds the raw text of any record with the
    wrong number of fields.
    """
    header = list(columns)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    if (
        by_name
        and not spark.read.text(path).where(F.col("value").rlike(r"\S")).isEmpty()
    ):
        header = [name.strip() for name in reader.csv(path).columns]
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "malformed")]
    )
    raw_df = reader.schema(schema).csv(path, columnNameOfCorruptRecord="malformed")
    require_columns(raw_df, columns)
    string_cols = {name: F.col(name) for name in columns}
    if header[-1] in string_cols:
        # CRLF line endings leave a trailing CR in the last field.
        string_cols[header[-1]] = F.regexp_replace(header[-1], r"\r\z", "")
    return raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("position"),
        "malformed",
        *(F.nullif(col, F.lit("")).alias(name) for name, col in string_cols.items()),
    )


class CsvFolder(VersionedFolder):
    """A versioned CSV dataset under ``path`` that is overwritten atomically."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def is_empty(self) -> bool:
        """Return True if no write has been committed or the latest write had no rows."""
        return not self.version.folders

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``, conformed to the declared schema."""
        folder = self.new_folder()
        row_count = write_csv(df.to(self.schema), folder)
        self.publish([], [folder] if row_count else [])

    def read(self) -> DataFrame:
        """Read the dataset using the declared schema."""
        return read_csv(self.spark, self.version.folders, self.schema)
