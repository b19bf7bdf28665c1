"""JSON string checks that are much cheaper than a full parse because they materialize no values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, column

# Spark's parser accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one valid JSON value. Never returns null.

    Spark ignores trailing content after a complete value, so the text is parsed once wrapped in
    an object and once wrapped in an array. Only a single value is valid in both.
    """
    object_json = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    array_json = F.concat(F.lit("["), text, F.lit("]"))
    sentinel = F.from_json(object_json, "closed boolean", STRICT_JSON_OPTIONS)["closed"]
    return (sentinel & (F.json_array_length(array_json) == 1)).eqNullSafe(True)


def json_root_type(text: ColumnOrName) -> Column:
    """Return the JSON root type ('object', 'array' or 'scalar'), or null for invalid JSON."""
    text = column(text)
    root_type = F.when(text.rlike(r"\A\s*\{"), "object").when(
        text.rlike(r"\A\s*\["), "array"
    )
    return F.when(is_valid_json(text), root_type.otherwise("scalar"))


def is_non_empty_json_array(text: ColumnOrName) -> Column:
    """Check whether ``text`` is a valid JSON array with at least one element."""
    return column(text).rlike(r"\A\s*+\[\s*+[^\]]") & is_valid_json(text)
