"""Match questions to languages using the language-to-tag mapping.

The mapping is a small, manually maintained list. While it stays small, it is inlined as literals
to avoid shuffling the questions. Larger mappings fall back to a join.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.text import normalize_key, parse_tags

MAX_INLINE_ENTRIES = 500


def _collect_languages_by_tag(language_tags: DataFrame) -> dict[str, list[str]] | None:
    """Collect the mapping into a dict, or return None if it is empty or too large to inline."""
    entries = language_tags.limit(MAX_INLINE_ENTRIES + 1).collect()
    if not 0 < len(entries) <= MAX_INLINE_ENTRIES:
        return None
    languages_by_tag = defaultdict(list)
    for entry in entries:
        languages_by_tag[entry.tag].append(entry.language)
    return languages_by_tag


def _to_map_literal(mapping: dict[str, list[str]]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def with_languages(questions: DataFrame, language_tags: DataFrame) -> DataFrame:
    """Add ``languages``, an array of the languages mapped to each question's ``tags``."""
    mapping = _collect_languages_by_tag(language_tags)
    if mapping is not None:
        mapped_tags = F.array_intersect(parse_tags("tags"), F.lit(list(mapping)))
        matches = F.transform(mapped_tags, lambda tag: _to_map_literal(mapping)[tag])
        return questions.withColumn("languages", F.flatten(matches))
    question_tags = questions.select(
        "question_id", F.explode(parse_tags("tags")).alias("tag")
    )
    matches = question_tags.join(language_tags, "tag").groupBy("question_id")
    return questions.join(
        matches.agg(F.collect_list("language").alias("languages")),
        "question_id",
        "left",
    ).withColumn("languages", F.coalesce("languages", F.array()))


def explode_by_language(questions: DataFrame, language_tags: DataFrame) -> DataFrame:
    """Return one row per question and ``language`` mapped to one of its tags."""
    question_tags = questions.withColumn("tag", F.explode(parse_tags("tags")))
    mapping = _collect_languages_by_tag(language_tags)
    if mapping is None:
        return question_tags.join(language_tags, "tag").drop("tag")
    matches = question_tags.where(F.col("tag").isin(list(mapping)))
    return matches.withColumn(
        "language", F.explode(_to_map_literal(mapping)[F.col("tag")])
    ).drop("tag")


def filter_language_only_questions(
    questions: DataFrame, language_tags: DataFrame
) -> DataFrame:
    """Return questions whose entire normalized ``tags`` string equals a mapped tag."""
    normalized_tags = normalize_key("tags")
    mapping = _collect_languages_by_tag(language_tags)
    if mapping is not None:
        return questions.where(normalized_tags.isin(list(mapping)))
    return questions.join(
        language_tags.select("tag"), normalized_tags == F.col("tag"), "left_semi"
    )
