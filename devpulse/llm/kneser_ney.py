"""A pair of interpolated Kneser-Ney bigram models, one for toxic and one for ordinary text.

Independently trained models would differ on every rare n-gram by chance, and that noise would
outweigh the few informative words. Counts are therefore pooled across classes: an n-gram keeps its
per-class counts only to the extent that its document frequencies show a real difference, and both
models ultimately back off to the same unigram distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm.ragged import Ragged, batch_slices
from devpulse.llm.words import SLICE_BYTES, hash_normalized_words, mix64
from devpulse.operators.joins import lookup_join
from devpulse.session import materialize, materialize_with_metrics

CLASSES = ("toxic", "ordinary")

# Absolute discounts. Bigrams that occur only once are discounted entirely.
BIGRAM_DISCOUNT = 0.75
WORD_DISCOUNT = 0.1

# Prior log odds that a word or bigram discriminates between the classes.
WORD_PRIOR = -5.0
BIGRAM_PRIOR = -10.0

# Marks the end of a text and serves as the context of its first word.
_BOUNDARY_TOKEN = 1

# Lookup tables for ``words``, ``contexts`` and ``bigrams``: sorted keys and one value per key and
# class. An extra last row holds the defaults for unseen keys.
Model = dict[str, tuple[np.ndarray, np.ndarray]]


def _tokenize_with_context(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return ``(contexts, tokens)``, where each token's context is the preceding token."""
    tokens = hash_normalized_words(texts).ended_by(_BOUNDARY_TOKEN)
    return np.roll(tokens.values, 1), tokens


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts) ^ words


def _emit_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per token, flagging each bigram's and word's first occurrence per document."""
    for batch in batches:
        for chunk in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            contexts, tokens = _tokenize_with_context(batch["text"][chunk])
            doc_idx, words = tokens.owners, tokens.values
            columns = {
                "context": contexts,
                "word": words,
                "toxic": batch["toxic"][chunk].take(doc_idx),
            }
            ngram_keys = {
                "bigram_docs": _bigram_keys(contexts, words),
                "word_docs": words,
            }
            for name, keys in ngram_keys.items():
                columns[name] = np.zeros(len(keys), bool)
                columns[name][
                    np.unique(keys ^ mix64(doc_idx), return_index=True)[1]
                ] = True
            yield pa.record_batch(columns)


def _sum_aggregates(*metrics: str) -> dict[str, Column]:
    columns = (f"{label}_{metric}" for metric in metrics for label in CLASSES)
    return {column: coalesce_zero(F.sum(column)) for column in columns}


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _class_proportion(totals: dict, label: str, metric: str) -> float:
    """Return a class's share of ``metric``, with add-one smoothing so it is never 0 or 1."""
    return (totals[f"{label}_{metric}"] + 1) / sum(
        totals[f"{c}_{metric}"] + 1 for c in CLASSES
    )


def _distinctive_probability(totals: dict, metric: str, prior: float) -> Column:
    """Return the posterior probability that an n-gram's class split differs from the corpus's."""
    doc_freq = sum(F.col(f"{label}_{metric}") for label in CLASSES)
    log_bayes_factor = -F.log(doc_freq) / 2
    for label in CLASSES:
        observed = F.col(f"{label}_{metric}")
        log_bayes_factor += coalesce_zero(
            observed
            * F.log(observed / (doc_freq * _class_proportion(totals, label, metric)))
        )
    return 1 / (1 + F.exp(-prior - log_bayes_factor))


def _interpolate_class_counts(
    totals: dict, metric: str, pooled: Column
) -> dict[str, Column]:
    """Interpolate from the ``pooled`` count to each class's count, weighted by ``distinctive``."""
    per_class = {
        label: F.col(f"{label}_{metric}") / _class_proportion(totals, label, metric)
        for label in CLASSES
    }
    return {
        label: pooled + F.col("distinctive") * (per_class[label] - pooled)
        for label in CLASSES
    }


def _collect_arrays(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select(*columns).toArrow()
    return [table[name].to_numpy() for name in columns]


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray, default: float
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], np.vstack([values[order], [default, default]]).astype(
        np.float32
    )


def _lookup(table: tuple[np.ndarray, np.ndarray], query_keys: np.ndarray) -> np.ndarray:
    keys, values = table
    query_keys, inverse = np.unique(query_keys, return_inverse=True)
    rows = np.searchsorted(keys, query_keys)
    if len(keys):
        rows[keys.take(rows, mode="clip") != query_keys] = len(keys)
    return values.take(rows[inverse], axis=0).astype(np.float64)


def fit_models(examples: DataFrame) -> Model:
    """Fit both models on a bounded set of ``examples`` with ``text`` and ``toxic`` columns."""
    schema = (
        "context long, word long, toxic boolean, bigram_docs boolean, word_docs boolean"
    )
    occurrences = examples.select("text", "toxic").mapInArrow(
        _emit_token_occurrences, schema
    )
    conditions = {"count": F.lit(True)} | {
        name: F.col(name) for name in ("bigram_docs", "word_docs")
    }
    count_aggs = {
        f"{label}_{name}": F.count_if(
            (F.col("toxic") == (label == "toxic")) & condition
        )
        for name, condition in conditions.items()
        for label in CLASSES
    }
    context_flags = {
        f"{label}_contexts": (F.col(f"{label}_count") > 0).cast("long")
        for label in CLASSES
    }
    bigrams, totals = materialize_with_metrics(
        occurrences.groupBy("context", "word")
        .agg(*_alias_columns(count_aggs))
        .withColumns(context_flags),
        **_sum_aggregates(*conditions, "contexts"),
    )

    # The unigram level uses continuation counts: the number of distinct contexts a word follows.
    words = materialize(
        bigrams.groupBy("word")
        .agg(
            F.count("*").alias("contexts"),
            *_alias_columns(_sum_aggregates("word_docs", "contexts")),
        )
        .withColumn(
            "distinctive", _distinctive_probability(totals, "word_docs", WORD_PRIOR)
        )
        .withColumns(_interpolate_class_counts(totals, "contexts", F.col("contexts")))
    )
    count = F.col("toxic_count") + F.col("ordinary_count")
    distinctive = F.greatest(
        "distinctive", _distinctive_probability(totals, "bigram_docs", BIGRAM_PRIOR)
    )
    discounted = {
        f"{label}_kept": F.when(
            count > 1, F.greatest(F.col(label) - BIGRAM_DISCOUNT, F.lit(0.0))
        )
        for label in CLASSES
    }
    bigrams = (
        lookup_join(bigrams, words.select("word", "distinctive"), ["word"])
        .withColumn("distinctive", distinctive)
        .withColumns(_interpolate_class_counts(totals, "count", count))
        .withColumns(discounted)
    )
    contexts = (
        bigrams.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in (*CLASSES, *discounted)))
        .where(F.isnotnull("toxic_kept"))
    )

    keys, pooled, *counts = _collect_arrays(words, "word", "contexts", *CLASSES)
    counts = np.column_stack(counts)
    oov_prob = 1 / (pooled.sum() + 1)
    retained_mass = np.maximum(counts - WORD_DISCOUNT, 0) / np.maximum(
        counts.sum(axis=0), 1
    )
    smoothed = retained_mass + (1 - retained_mass.sum(axis=0)) * pooled[:, None] / max(
        pooled.sum(), 1
    )
    model = {"words": _build_lookup_table(keys, (1 - oov_prob) * smoothed, oov_prob)}

    keys, *sums = _collect_arrays(contexts, "context", *CLASSES, *discounted)
    scale = 1 / np.maximum(np.column_stack(sums[:2]), BIGRAM_DISCOUNT)
    model["contexts"] = _build_lookup_table(
        keys, 1 - np.column_stack(sums[2:]) * scale, 1
    )

    context, word, *retained_mass = _collect_arrays(
        bigrams.where(count > 1), "context", "word", *discounted
    )
    bigram_probs = np.column_stack(retained_mass) * _lookup(
        _build_lookup_table(keys, scale, 0), context
    )
    return model | {
        "bigrams": _build_lookup_table(_bigram_keys(context, word), bigram_probs, 0)
    }


def predict_probabilities(
    model: Model, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return P(word | context) for each word and class."""
    backoff = _lookup(model["contexts"], contexts) * _lookup(model["words"], words)
    return _lookup(model["bigrams"], _bigram_keys(contexts, words)) + backoff


def log_likelihoods(model: Model, texts: pa.Array) -> dict[str, np.ndarray]:
    """Return each text's natural log-likelihood per token by class, including the end token."""
    contexts, tokens = _tokenize_with_context(texts)
    log_probs = np.log(predict_probabilities(model, contexts, tokens.values))
    return {
        label: tokens.sum(log_probs[:, i]) / tokens.sizes
        for i, label in enumerate(CLASSES)
    }
