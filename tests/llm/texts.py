"""Synthetic test documents and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, blank and very short texts, non-Latin scripts, unusual whitespace, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "Éclair éclair ÉCLAIR \x0b日本語\x0c🙂\x00end ",
    "<|endoftext|> 's  \n\n  x 　y  z ",
    "x" * 30_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = "block size score kept tokens weight row doc lookup_key rule".split()


def generate_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return words


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a documents DataFrame from texts or word lists, with sequential IDs starting at 0."""
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return make_docs_df(spark, list(enumerate(joined_texts)))


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'unrelated' AS `{name}`" for name in CLASHING_COLUMNS)
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = reference_split_words(lowercase_ascii(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_sets(sets: Sequence[set], percent: int = 75) -> list[list[int]]:
    """For each set, return the indices of other sets with Jaccard similarity >= `percent`%."""

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= percent * len(a | b)

    return [
        [j for j, b in enumerate(sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(sets)
    ]


def connected_component_labels(adjacency: list[list[int]]) -> list[int]:
    labels = list(range(len(adjacency)))
    while labels != (
        next_labels := [
            min([labels[i], *(labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        labels = next_labels
    return labels
