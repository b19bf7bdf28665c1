"""Strict, typed parsing of CSV records stored in a string column, one per row.

Spark's CSV reader repairs bad quoting and accepts values such as '12.0' or '2024-1-5'. Loads
must reject those records and report which field was invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from devpulse.functions.columns import prevent_inlining
from devpulse.functions.text import strip

# Matches an RFC 4180 field and its trailing comma, anchored at the end of the previous match.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9:.]+) ?(Z|UTC|[+-][0-9:]+)?)?\z"
)

BAD_RECORD = "record"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_decimal(text: Column, dtype: DecimalType) -> Column:
    # Check the magnitude as a double first so extreme exponents never reach the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 10.0 ** -(dtype.scale + 1), F.lit(0).cast(dtype))
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        value.when(magnitude < 10.0**dtype.precision, text.try_cast(dtype)),
    )


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    date, time, zone = (
        F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, n), F.lit(""))
        for n in (1, 2, 3)
    )
    padded_time = F.regexp_replace(
        F.coalesce(time, F.lit("00:00")), r"\A\d+:\d+\z", "$0:00"
    )
    return F.concat(
        date, F.lit("T"), padded_time, F.coalesce(zone, F.lit("Z"))
    ).try_cast("timestamp")


def parse_value(text: Column, dtype: DataType) -> Column:
    """Parse a field as ``dtype``, returning null if it is invalid."""
    match dtype:
        case StringType():
            return text
        case BooleanType():
            return F.lower(text) == "true"
        case DateType():
            return F.when(text.rlike(_DATE_PATTERN), text.try_cast(dtype))
        case TimestampType():
            return _parse_timestamp(strip(text))
        case IntegerType() | LongType():
            return F.when(
                strip(text).rlike(_INTEGER_PATTERN), strip(text).try_cast(dtype)
            )
        case DecimalType():
            return _parse_decimal(strip(text), dtype)
    raise TypeError(f"CSV fields of type {dtype.simpleString()} are not supported")


def parse_records(df: DataFrame, text_column: str, schema: StructType) -> DataFrame:
    """Parse ``text_column`` into the columns of ``schema``, add ``reason`` and drop header rows.

    ``reason`` is null for a valid record, 'record' for one that is null, badly quoted or has the
    wrong number of fields, and otherwise the name of the first invalid field.
    """
    text = F.col(text_column)
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    is_header = text.eqNullSafe(",".join(schema.names))
    split_df = df.where(~is_header).withColumn("fields", prevent_inlining(fields))
    is_complete = (F.size("fields") == len(schema)) & (
        F.array_join("fields", ",") == text
    )
    string_cols = [
        _unquote(F.get("fields", i)).alias(name) for i, name in enumerate(schema.names)
    ]
    typed_cols = [parse_value(F.col(f.name), f.dataType).alias(f.name) for f in schema]
    typed_df = split_df.select(
        *df.columns, is_complete.alias("complete"), *string_cols
    ).select(*df.columns, F.inline(F.array(F.struct("complete", *typed_cols))))
    reason = F.when(~F.col("complete").eqNullSafe(True), BAD_RECORD)
    for name in schema.names:
        reason = reason.when(F.isnull(name), name)
    return typed_df.withColumn("reason", reason).drop("complete")
