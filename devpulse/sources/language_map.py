"""Mapping from repository languages to question tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.sources.tables import open_table

# Languages included in the correlation and their tags. The language_tags table overrides these.
DEFAULT_LANGUAGE_TAGS = {
    "python": "python",
    "javascript": "javascript",
    "typescript": "typescript",
    "c#": "c-sharp",
    "c++": "c++",
    "java": "java",
    "php": "php",
    "go": "go",
    "ruby": "ruby",
    "rust": "rust",
    "kotlin": "kotlin",
    "swift": "swift",
}


def read_language_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``language_tags`` lookup table, or the default mapping if it does not exist."""
    table = open_table(spark, data_dir, "language_tags")
    if table.exists():
        return table.read_ready()
    languages, tags = (
        F.lit(list(names)) for names in zip(*DEFAULT_LANGUAGE_TAGS.items())
    )
    return spark.tvf.explode(F.map_from_arrays(languages, tags)).toDF(
        *table.schema.names
    )
