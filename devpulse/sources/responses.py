"""Parse, validate and flatten raw HTTP responses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from devpulse import schemas
from devpulse.functions.columns import prevent_inlining
from devpulse.functions.documents import STRICT_JSON_OPTIONS, json_root_type

HTTP_OK = 200
HTTP_PENDING = 202
HTTP_MIN_ERROR_STATUS = 400

# Sort keys that put responses, and the items within each, in arrival order.
RESPONSE_ORDER = ("fetched_at", "response_id")
ITEM_ORDER = (*RESPONSE_ORDER, "item_index")


class ResponseSource(NamedTuple):
    """A response table's name, request key column and payload schema."""

    table: str
    request_column: str
    document: DataType


SEARCHES = ResponseSource("search_responses", "language", schemas.SEARCH_DOCUMENT)
DETAILS = ResponseSource("detail_responses", "repository", schemas.DETAIL_DOCUMENT)
COMMITS = ResponseSource("commit_responses", "repository", schemas.COMMIT_DOCUMENT)
QUESTIONS = ResponseSource("question_responses", "tag", schemas.QUESTION_DOCUMENT)
SOURCES = (SEARCHES, DETAILS, COMMITS, QUESTIONS)


def parse_bodies(responses_df: DataFrame, schema: DataType) -> DataFrame:
    """Parse the JSON ``body`` column, adding ``root`` and ``doc``.

    ``root`` is 'object', 'array' or 'scalar', or null if the body is not valid JSON. ``doc`` is
    the body parsed with ``schema``, or null if it is invalid or has a different root type.

    On its own, ``from_json`` returns partial results for truncated JSON and ignores trailing
    content. The body is therefore wrapped in an object whose last field is reached only if the
    body is well formed. Bodies that match the schema are parsed once; only the rest are reparsed.
    """
    expected_root = "array" if isinstance(schema, ArrayType) else "object"
    wrapper = F.from_json(
        F.concat(F.lit('{"docs":['), "body", F.lit('],"closed":true}')),
        schemas.make_schema(
            docs=ArrayType(schema), closed=schemas.BOOLEAN, misfit=schemas.TEXT
        ),
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    doc = F.get("frame.docs", 0)
    is_complete = F.col("frame.closed") & (F.array_size("frame.docs") == 1)
    matches_schema = is_complete & F.isnull("frame.misfit") & doc.isNotNull()
    root = F.when(matches_schema, expected_root).otherwise(json_root_type("body"))
    return (
        responses_df.withColumn("frame", prevent_inlining(wrapper))
        .withColumn("root", prevent_inlining(root))
        .select(
            *responses_df.columns,
            "root",
            F.when(has_root_type(expected_root), doc).alias("doc"),
        )
    )


def parse_responses(responses_df: DataFrame, source: ResponseSource) -> DataFrame:
    """Parse one source's response bodies and add the columns common to all four sources.

    These are ``source_table``, ``request_key`` and, for bodies that are JSON objects,
    ``message`` and ``error_message``.
    """
    error = F.col("doc")
    if not isinstance(source.document, StructType):
        error = F.when(
            has_root_type("object"), F.from_json("body", schemas.ERROR_DOCUMENT)
        )
    return parse_bodies(responses_df, source.document).select(
        "*",
        F.lit(source.table).alias("source_table"),
        F.col(source.request_column).alias("request_key"),
        error["message"].alias("message"),
        error["error_message"].alias("error_message"),
    )


def union_sources(
    build_df: Callable[[ResponseSource], DataFrame],
    sources: Sequence[ResponseSource] = SOURCES,
) -> DataFrame:
    """Call ``build_df`` for each source and union the results by column name."""
    return reduce(DataFrame.unionByName, map(build_df, sources))


def read_request_log(
    read_table: Callable[[str], DataFrame], sources: Sequence[ResponseSource] = SOURCES
) -> DataFrame:
    """Read the metadata of every response, without bodies. ``read_table`` loads a table by name."""

    def read_metadata(source: ResponseSource) -> DataFrame:
        return read_table(source.table).select(
            F.lit(source.table).alias("source_table"),
            "run_date",
            F.col(source.request_column).alias("request_key"),
            *RESPONSE_ORDER,
            "status",
        )

    return union_sources(read_metadata, sources)


def has_root_type(root_type: str) -> Column:
    """Check whether a parsed body is valid JSON with the given root type. Never null."""
    return F.col("root").eqNullSafe(root_type)


def has_items() -> Column:
    """Check whether a parsed body is a valid JSON object with an ``items`` array."""
    return F.isnotnull("doc.items")


def is_ok() -> Column:
    """Check whether the HTTP status is 200 OK."""
    return F.col("status") == HTTP_OK


def is_failure() -> Column:
    """Check whether the HTTP status is a client or server error."""
    return F.col("status") >= HTTP_MIN_ERROR_STATUS


def response_error_reason(source: ResponseSource) -> Column:
    """Return the first validation error for a parsed response, or null if it is valid.

    In order of precedence: 'pending' (commit statistics are still being computed), 'status',
    'unreadable', 'message' (the API reported an error) and 'shape'.
    """
    is_pending = (F.col("status") == HTTP_PENDING) & F.lit(source is COMMITS)
    if source is COMMITS:
        has_expected_shape = has_root_type("array")
    else:
        has_expected_shape = (
            has_root_type("object") if source is DETAILS else has_items()
        )
    return (
        F.when(is_pending, "pending")
        .when(~is_ok(), "status")
        .when(F.isnull("root"), "unreadable")
        .when(F.isnotnull("message"), "message")
        .when(~has_expected_shape, "shape")
    )


def flatten_items(
    parsed_df: DataFrame,
    source: ResponseSource,
    is_valid: Column,
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Explode valid responses into one row per ``item``, keeping one row per invalid response.

    ``reason`` is null for accepted items. Invalid responses have their error in ``reason`` and
    their body in ``payload``. Items missing any of ``required_fields`` have 'missing_<field>'
    in ``reason`` and their JSON in ``payload``.
    """
    metadata_cols = ["source_table", "run_date", "request_key", *RESPONSE_ORDER]
    items_df = parsed_df.select(
        *metadata_cols,
        F.when(~is_valid, response_error_reason(source)).alias("reason"),
        F.when(~is_valid, F.col("body")).alias("payload"),
        F.posexplode_outer(F.when(is_valid, F.col("doc.items"))).alias(
            "item_index", "item"
        ),
    ).where(F.isnotnull("reason") | F.isnotnull("item_index"))
    null_checks = [
        F.when(F.isnull(f"item.{name}"), f"missing_{name}") for name in required_fields
    ]
    reason = F.coalesce("reason", *null_checks)
    payload = F.when(reason.isNotNull(), F.coalesce("payload", F.to_json("item")))
    return items_df.withColumns({"reason": reason, "payload": payload})


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``."""
    return df.where(F.isnull("reason"))


def to_quarantine_rows(df: DataFrame) -> DataFrame:
    """Return the deduplicated rejected rows in the quarantine schema."""
    return df.where(F.isnotnull("reason")).select(*schemas.QUARANTINE.names).distinct()
