"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models.

The difference in per-token log-likelihood is converted to a probability with Platt scaling
(Platt, 1999), fitted on labelled documents held out from language model training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.kneser_ney import Model, fit_models, log_likelihoods
from devpulse.llm.tables import (
    eager_shuffle_cleanup,
    select_id_and_text,
    in_fold,
    read_corpus,
    read_texts,
)
from devpulse.llm.words import hash_normalized_words, map_texts, shingles
from devpulse.operators.selection import earliest_per_key
from devpulse.session import materialize, materialize_with_metrics

# Per-class limits on the labelled training data. These also bound the size of the models, and
# therefore of the broadcast.
MAX_CLASS_DOCUMENTS = 20_000
MAX_CLASS_BYTES = 12 * 2**20

_CALIBRATION_FOLDS = 4
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class ToxicityClassifier:
    """The two language models and the Platt scaling parameters for their log-likelihood ratio."""

    models: Model
    slope: float
    intercept: float


def _compute_minhash(texts: pa.Array) -> dict:
    """Compute one MinHash per text. Exact duplicates and most near-duplicates share the value."""
    shingle_hashes = shingles(hash_normalized_words(texts).ended_by(0), 5)
    return {"least": np.minimum.reduceat(shingle_hashes.values, shingle_hashes.starts)}


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return a bounded, deduplicated random sample per class and the toxic prior over all labels."""
    docs = select_id_and_text(docs, F.xxhash64("doc_id", "text").alias("draw"))
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sizes = docs.select(
        "doc_id", "draw", F.octet_length("text").alias("size")
    ).distinct()
    labelled, counts = materialize_with_metrics(
        sizes.join(labels.where(F.isnotnull("toxic")), "doc_id"),
        toxic=F.count_if("toxic"),
        all=F.count("*"),
    )

    def sample_class(is_toxic: bool) -> DataFrame:
        eligible = labelled.where(
            (F.col("toxic") == is_toxic) & (F.col("size") <= max_bytes)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        candidates = (
            eligible.orderBy("draw")
            .limit(max_documents)
            .withColumn("total", cumulative_bytes)
        )
        return candidates.where(F.col("total") <= max_bytes).select(
            "doc_id", "draw", "toxic"
        )

    sampled = docs.join(
        F.broadcast(sample_class(True).union(sample_class(False))), ["doc_id", "draw"]
    )
    sampled = sampled.withColumn(
        "family", map_texts(_compute_minhash, "least long")["least"]
    )
    fold = (
        F.row_number().over(Window.partitionBy("toxic").orderBy("draw"))
        % _CALIBRATION_FOLDS
    )
    examples = earliest_per_key(sampled, ["toxic", "family"], ["draw"]).withColumn(
        "fold", fold
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(examples.repartition(num_partitions)), (
        counts["toxic"] + 0.1
    ) / (counts["all"] + 1)


def _score_texts(texts: pa.Array, models: Broadcast) -> dict:
    return log_likelihoods(models.value, texts)


def _with_likelihoods(
    docs: DataFrame, passthrough_col: str, models: Model
) -> DataFrame:
    score_fn = partial(
        _score_texts, models=docs.sparkSession.sparkContext.broadcast(models)
    )
    scored = docs.select(
        passthrough_col,
        map_texts(score_fn, "toxic double, ordinary double").alias("logs"),
    )
    return scored.select(
        passthrough_col,
        (F.col("logs.toxic") - F.col("logs.ordinary")).alias("log_ratio"),
        F.col("logs.toxic").alias("toxic_log_likelihood"),
        F.col("logs.ordinary").alias("ordinary_log_likelihood"),
    )


def fit_calibration_curve(
    log_ratios: np.ndarray, is_toxic: np.ndarray, prior: float
) -> tuple[float, float]:
    """Fit a logistic slope and intercept, giving toxic rows a ``prior`` share of the total weight."""
    params = np.array([1.0, np.log(prior / (1 - prior))])
    positives = is_toxic.sum()
    negatives = (~is_toxic).sum()
    if not positives or not negatives:
        return tuple(params.tolist())
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    targets = np.where(is_toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    weights = len(is_toxic) * np.where(
        is_toxic, prior / positives, (1 - prior) / negatives
    )

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE_PENALTY * params @ params / 2
        )

    while True:
        probs = np.exp(-np.logaddexp(0, -features @ params))
        gradient = features.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * params
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        newton_step = np.linalg.solve(hessian, gradient)
        next_params = min(
            (params - newton_step / 2**halvings for halvings in range(30)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-9:
            return tuple(params.tolist())
        params = next_params


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_CLASS_DOCUMENTS,
    max_bytes: int = MAX_CLASS_BYTES,
) -> ToxicityClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` value in ``labels``.

    Each class is downsampled to ``max_documents`` and ``max_bytes``, then deduplicated. A document
    is toxic if any of its labels is toxic. Null labels and ids are ignored. With no training
    examples, every text's score is the toxic prior, which is 0.1 if there are no labels.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        examples, prior = _sample_training_examples(
            docs, labels, max_documents, max_bytes
        )
        calibration_models = fit_models(examples.where("fold > 0"))
        held_out = _with_likelihoods(
            examples.where("fold = 0"), "toxic", calibration_models
        ).toArrow()
        held_out = held_out.sort_by(
            [("log_ratio", "ascending"), ("toxic", "ascending")]
        )
        params = fit_calibration_curve(
            held_out["log_ratio"].to_numpy(), held_out["toxic"].to_numpy(), prior
        )
        return ToxicityClassifier(fit_models(examples), *params)


def score_toxicity(
    docs: DataFrame, classifier: ToxicityClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if >= ``threshold``).

    Also returns the per-token log-likelihoods and their ``log_ratio``. The score depends only on
    the full text, ignoring case and punctuation. Null text is scored as empty text, using only the
    end-of-text token. Other columns are ignored, and empty input produces empty output.
    """
    scored = _with_likelihoods(docs, "doc_id", classifier.models)
    score = 1 / (
        1 + F.exp(-classifier.slope * F.col("log_ratio") - classifier.intercept)
    )
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", score.alias("score"), predicted, *scored.columns[1:])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of them ``held_out`` for evaluation."""
    held_out = in_fold(4, 2)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    classifier = fit_toxicity(read_corpus(spark, data_dir), labels)
    scored = score_toxicity(read_texts(spark, data_dir), classifier)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
