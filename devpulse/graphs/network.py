"""Co-occurrence graph of question tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.text import parse_tags
from devpulse.operators.itemsets import generate_item_pairs
from devpulse.session import materialize


class TagNetwork:
    """Tag frequencies and co-occurrence counts, computed in one pass over the questions.

    ``tags`` contains each ``tag`` with its ``question_count``. ``pairs`` contains co-occurring
    tags ``a`` < ``b``, with the number of questions they share in ``together``.
    """

    def __init__(self, questions: DataFrame):
        occurrences = generate_item_pairs(questions, parse_tags("tags"), with_self=True)
        counts = materialize(
            occurrences.groupBy("a", "b").agg(F.count("*").alias("together"))
        )
        is_self_pair = F.col("a") == F.col("b")
        self.tags = counts.where(is_self_pair).select(
            F.col("a").alias("tag"), F.col("together").alias("question_count")
        )
        self.pairs = counts.where(~is_self_pair)

    def pairs_with_counts(self) -> DataFrame:
        """Return the pairs with each tag's question count in ``count_a`` and ``count_b``."""
        with_count_a = self.pairs.join(self.tags.toDF("a", "count_a"), "a")
        return with_count_a.join(self.tags.toDF("b", "count_b"), "b")

    def links(self) -> DataFrame:
        """Return each pair as edges in both directions: ``source``, ``target`` and ``weight``."""
        both_directions = F.stack(F.lit(2), "a", "b", "b", "a").alias(
            "source", "target"
        )
        return self.pairs.select(both_directions, F.col("together").alias("weight"))
