"""Deterministic train/test split for questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out() -> Column:
    """Return true for one in five questions. The split is based on id, so it is stable across runs."""
    return F.col("question_id") % FOLDS == 0
