"""Sample a corpus so that its tokens match target shares by source, language and topic.

Targets are marginal distributions, one per dimension, but each document contributes to all of them.
Iterative proportional fitting (Deming and Stephan, 1940) finds a weight for every cell (combination
of values) by rescaling to each dimension in turn until convergence. Everything runs in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm.tables import read_texts
from devpulse.llm.words import WORD_PATTERN
from devpulse.operators.joins import salted_lookup_join, lookup_join
from devpulse.session import materialize, materialize_with_metrics

# Per dimension: explicit weights by value, or an exponent applied to each value's token count.
MixtureTargets = Mapping[str, Mapping[str | None, float] | float]

# Flatten the source distribution the most, so no single source dominates, and topics the least.
DEFAULT_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
SAMPLE_FRACTION = 0.5

# Keywords are matched anywhere in the text. The first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "legal": ("licensed under", "License", "rights reserved", "Copyright"),
    "technical": ("://", "_key", "_KEY", "token", "password"),
    "contact": ("@",),
}

# The fit has converged when a sweep reallocates at most this fraction of the token budget.
TOLERANCE = 1e-5

# Up to this many cells are fitted in one task, several sweeps at a time and without a shuffle.
FEW_CELLS = 50_000
_SWEEPS_PER_STEP = 4


def classify_topic(
    text: Column, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in ``text``, or ``general`` if none matches."""
    matches = (
        F.when(text.contains(keyword), topic)
        for topic, keywords in topics.items()
        for keyword in keywords
    )
    return F.coalesce(*matches, F.lit("general"))


def count_words(text: Column) -> Column:
    """Count the words in ``text`` as a proxy for its token count. Null counts as zero."""
    return coalesce_zero(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(F.try_divide(numerator, denominator))


def _with_marginal_total(
    cells: DataFrame, key: str, amount: str, single_partition: bool
) -> DataFrame:
    """Add ``margin``, the sum of ``amount`` over all cells with the same ``key``."""
    if single_partition:
        return cells.withColumn("margin", F.sum(amount).over(Window.partitionBy(key)))
    cells = materialize(cells.drop("margin"))
    return lookup_join(
        cells, cells.groupBy(key).agg(F.sum(amount).alias("margin")), [key]
    )


def _target_weight(key: str, target: Mapping[str | None, float] | float) -> Column:
    if not isinstance(target, Mapping):
        return F.when(
            F.col("margin") > 0, F.pow("margin", F.lit(float(target)))
        ).otherwise(0.0)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights cannot be negative")
    values = F.array(*(F.array(F.lit(value).cast("string")) for value in target))
    weights = F.array(*(F.lit(float(weight)) for weight in target.values()))
    weight_map = F.map_from_arrays(
        values.cast("array<array<string>>"), weights.cast("array<double>")
    )
    return coalesce_zero(F.try_element_at(weight_map, F.array(key)))


def rake(
    cells: DataFrame, targets: MixtureTargets, keep_share: float, tolerance: float
) -> DataFrame:
    """Fit the cells' ``tokens`` to the target marginals and add a sampling ``probability``."""
    columns = cells.columns
    cells, corpus_metrics = materialize_with_metrics(
        cells, count=F.count("*"), tokens=F.sum("tokens")
    )
    single_partition = corpus_metrics["count"] <= FEW_CELLS
    token_budget = keep_share * (corpus_metrics["tokens"] or 0)

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if single_partition else df

    cells, totals = coalesce_if_small(cells), {}
    for key, target in targets.items():
        target_weight = _target_weight(key, target)
        cell_contribution = target_weight * _safe_divide(
            F.col("tokens"), F.col("margin")
        )
        cells = _with_marginal_total(cells, key, "tokens", single_partition)
        cells = cells.withColumns(
            {f"{key}_goal": target_weight, f"{key}_part": cell_contribution}
        )
        totals[key] = F.sum(f"{key}_part")
    cells = cells.withColumn("weight", F.col("tokens") * float(keep_share))
    cells, totals = materialize_with_metrics(cells, **totals)

    def run_sweep(cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("before", F.col("weight"))
        for key in targets:
            target_tokens = F.col(f"{key}_goal") * (
                token_budget / totals[key] if totals[key] else 0.0
            )
            fitted = F.least(
                target_tokens * _safe_divide(F.col("weight"), F.col("margin")),
                F.col("tokens"),
            )
            cells = _with_marginal_total(
                cells, key, "weight", single_partition
            ).withColumn("weight", fitted)
        return cells

    while True:
        cells = coalesce_if_small(cells)
        for _ in range(_SWEEPS_PER_STEP):
            cells = run_sweep(cells)
        total_change = coalesce_zero(F.sum(F.abs(F.col("weight") - F.col("before"))))
        cells, sweep_metrics = materialize_with_metrics(cells, moved=total_change)
        if sweep_metrics["moved"] <= tolerance * token_budget:
            probability = _safe_divide(F.col("weight"), F.col("tokens")).alias(
                "probability"
            )
            return cells.select(*columns, probability)


def calibrate(
    docs: DataFrame,
    targets: MixtureTargets,
    tokens: Column,
    keep_share: float = SAMPLE_FRACTION,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return every row as a ``doc`` struct, with ``n_tokens``, ``probability`` and ``sampled``.

    In expectation, the sample contains ``keep_share`` of the ``tokens``, distributed over each
    dimension according to ``targets``. Values without a weight are never sampled, and the weight of
    a value without tokens is redistributed. Sampling is without replacement: if there are too few
    tokens or the targets conflict, the fit gets as close as it can and favours the last dimension.
    Use ``compute_mixture_shares`` to inspect the resulting mixture.

    Null is treated as a regular value. A row without tokens gets its cell's probability, which is
    zero if the whole cell has no tokens. The random draw depends only on ``seed`` and ``doc_id``,
    so rows with the same id (including null) get the same draw. Input columns are nested in ``doc``
    to avoid name collisions. Empty input yields an empty result.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "A mixture needs targets, and a share to keep above 0 and at most 1"
        )
    keys = {f"key_{i}": name for i, name in enumerate(targets)}
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("n_tokens"),
        *(F.col(name).cast("string").alias(key) for key, name in keys.items()),
    )
    cells = keyed_docs.groupBy(*keys).agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")
    )
    fitted = rake(
        cells, {key: targets[name] for key, name in keys.items()}, keep_share, tolerance
    )

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc.doc_id", F.lit(seed)), 11) / 2**53
    )
    return salted_lookup_join(keyed_docs, fitted, list(keys), "rows").select(
        "doc",
        "n_tokens",
        "probability",
        (uniform_draw < F.col("probability")).alias("sampled"),
    )


def compute_mixture_shares(
    calibrated: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return the corpus, fitted and sampled token counts per ``dimension`` and ``value``."""
    values = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col("doc")[name].cast("string").alias("value"),
        )
        for name in dimensions
    ]
    return (
        calibrated.select("*", F.inline(F.array(*values)))
        .groupBy("dimension", "value")
        .agg(
            F.sum("n_tokens").alias("corpus_tokens"),
            F.sum(F.col("n_tokens") * F.col("probability")).alias("fitted_tokens"),
            F.sum(F.col("n_tokens") * F.col("sampled").cast("long")).alias(
                "sampled_tokens"
            ),
        )
    )


def balance_corpus(
    docs: DataFrame, targets: MixtureTargets = DEFAULT_TARGETS
) -> DataFrame:
    """Run ``calibrate`` on word counts, overwriting any ``topic`` with one derived from text."""
    text = F.col("text")
    return calibrate(
        docs.withColumn("topic", classify_topic(text)), targets, count_words(text)
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``probability`` and ``sampled`` flag for a balanced 50% sample."""
    doc_columns = (f"doc.{name}" for name in ("doc_id", *DEFAULT_TARGETS))
    mixture = balance_corpus(read_texts(spark, data_dir))
    return mixture.select(*doc_columns, "n_tokens", "probability", "sampled")
