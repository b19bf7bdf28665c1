"""Text normalization for language names, tag lists and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.functions.columns import ColumnOrName, column

# Characters with the Unicode White_Space property. Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches one item in a comma-separated list, excluding leading and trailing whitespace.
_TAG_CHAR_PATTERN = r"[^,\p{IsWhite_Space}]"
_TAG_PATTERN = f"{_TAG_CHAR_PATTERN}(?:[^,]*{_TAG_CHAR_PATTERN})?"

# Keep trailing symbols that distinguish languages, as in "c++" and "c#".
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+[+#]*"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_key(text: ColumnOrName) -> Column:
    """Lowercase and trim a language or tag for comparison."""
    return strip(F.lower(text))


def language_key() -> Column:
    """Normalize the ``language`` column, keeping its name."""
    return normalize_key("language").alias("language")


def join_tags(tags: ColumnOrName) -> Column:
    """Serialize non-null tags to the stored comma-separated format; '' if there are none."""
    return F.coalesce(F.array_join(tags, ","), F.lit(""))


def parse_tags(tags: ColumnOrName) -> Column:
    """Parse a stored tag string into distinct normalized tags, preserving order; empty for null."""
    matches = F.regexp_extract_all(
        F.coalesce(F.lower(tags), F.lit("")), F.lit(_TAG_PATTERN), 0
    )
    return F.array_distinct(matches)


def has_tags(tags: ColumnOrName) -> Column:
    """Check whether a stored tag string contains any tag; null for null input."""
    return column(tags).rlike(_TAG_CHAR_PATTERN)


def distinct_tags(tags: ColumnOrName) -> Column:
    """Deduplicate a polled tag array and drop nulls, without normalizing the values."""
    return F.array_except(tags, F.array(F.lit(None).cast("string")))


def split_distinct(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator into distinct, unmodified items; null for null or empty text."""
    text = column(text)
    return F.when(text != "", F.array_distinct(F.split(text, rf"\Q{separator}\E")))


def distinct_words(text: ColumnOrName) -> Column:
    """Tokenize text into distinct lowercase words; empty for null input."""
    words = F.regexp_extract_all(
        F.coalesce(F.lower(text), F.lit("")), F.lit(_WORD_PATTERN), 0
    )
    return F.array_distinct(words)
