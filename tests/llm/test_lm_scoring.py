"""Tests for the attention model: gradients, causal masking, sliding windows and training."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm import attention
from devpulse.llm.attention import STRIDE, WINDOW_SIZE
from devpulse.llm.lm_scoring import Scorer, document_likelihoods, score_corpus
from devpulse.llm.ragged import Ragged
from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_words,
    make_docs_df,
    reference_split_words,
)

SIZE = 12
PATHS, ODDS = attention.build_huffman_tree(np.arange(1.0, SIZE + 1))


@pytest.fixture
def flat():
    initial_weights = attention.init_weights(SIZE, 0)
    return initial_weights + np.random.default_rng(1).normal(
        0, 0.3, len(initial_weights)
    )


def reference_next_token_probs(
    flat_weights: np.ndarray, context: list[int]
) -> np.ndarray:
    """Compute next-token probabilities for a single position, without batching or masking."""
    weights = attention.unpack_weights(flat_weights, SIZE)
    embedded = weights.tokens[context]
    scores = np.exp(
        embedded @ (embedded[-1] @ weights.query)
        + weights.distance[: len(embedded)][::-1]
    )
    hidden = embedded[-1] + scores / scores.sum() @ embedded @ weights.value
    hidden = (
        hidden
        + np.maximum(hidden @ weights.expand, 0) @ weights.project
        + weights.offset
    )
    left_probs = 1 / (1 + np.exp(-(weights.nodes @ hidden + ODDS)))
    branch_probs = np.column_stack([left_probs, 1 - left_probs]).ravel()
    return np.array([branch_probs[PATHS[token]].prod() for token in range(SIZE)])


def test_probabilities_sum_to_one_and_initially_match_token_frequencies(flat):
    assert reference_next_token_probs(flat, [3, 1, 4]).sum() == pytest.approx(1)
    initial_probs = reference_next_token_probs(
        attention.init_weights(SIZE, 0), [3, 1, 4]
    )
    assert initial_probs == pytest.approx(np.arange(1, SIZE + 1) / 78, rel=1e-5)


def test_windows_score_each_token_once_with_causal_context(flat):
    rng = np.random.default_rng(2)
    pad_length = WINDOW_SIZE - STRIDE + 1
    texts = [rng.integers(0, SIZE, size).tolist() for size in (1, 15, 16, 17, 32, 4000)]

    def reference_log10_prob(text: list[int]) -> float:
        padded = [SIZE - 1] * pad_length + text
        contexts = (
            padded[pos // STRIDE * STRIDE : pad_length + pos]
            for pos in range(len(text))
        )
        return sum(
            math.log10(reference_next_token_probs(flat, c)[t])
            for c, t in zip(contexts, text)
        )

    actual = Scorer((PATHS.values, PATHS.offsets, ODDS), flat).log10_probabilities(
        Ragged.of(texts)
    )
    assert actual.tolist() == pytest.approx(
        [reference_log10_prob(text) for text in texts]
    )


def test_gradients_match_finite_differences(flat):
    rng = np.random.default_rng(3)
    weights = attention.unpack_weights(flat, SIZE)
    windows = rng.integers(0, SIZE, (3, WINDOW_SIZE))
    d_state = rng.normal(size=(3 * STRIDE, attention.EMBEDDING_DIM))
    activations = attention.forward(weights, windows)
    d_embedded, gradients = attention.backward(weights, activations, d_state)
    gradients["tokens"] = np.zeros_like(weights.tokens)
    np.add.at(gradients["tokens"], windows, d_embedded)

    for name, gradient in gradients.items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = (
            weights._replace(**{name: getattr(weights, name) + d})
            for d in (delta, -delta)
        )
        f_plus, f_minus = (
            np.vdot(attention.forward(w, windows).state, d_state) for w in perturbed
        )
        assert (f_plus - f_minus) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        ), name


def test_attention_learns_dependencies_beyond_previous_token(spark, vocabulary):
    def generate_text(seed: int, verbs: list[str]) -> str:
        animal_indices = np.random.default_rng(seed).integers(0, 2, 100)
        return "".join(
            f" {['cat', 'dog'][i]} will then {verbs[i]}" for i in animal_indices
        )

    texts = [generate_text(seed, ["sleep", "run"]) for seed in range(400)] + [
        generate_text(399, ["run", "sleep"])
    ]
    docs_df = documents(spark, texts)
    held_out = F.col("doc_id") >= 399
    scores = collect_tuples(
        score_corpus(docs_df, held_out, vocabulary), "doc_id", "score"
    )
    (_, original_score), (_, swapped_score) = scores[-2:]
    assert (
        swapped_score + 100 < original_score
        and -45 < original_score < 100 * math.log10(0.5) + 2
    )
    rescored_df = score_corpus(
        docs_df.orderBy("text").repartition(3), held_out, vocabulary
    )
    assert collect_tuples(rescored_df, "doc_id", F.round("score", 2)) == [
        (n, round(s, 2)) for n, s in scores
    ]


def test_counts_and_scores_edge_case_rows(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(0, 40_000))]),
        (3, "one"),
        (None, "one more"),
    ]
    tokenized = [
        [*reference_split_words(lowercase_ascii(text)), None] for _, text in rows
    ]
    counts = Counter(
        word
        for (doc_id, _), tokens in zip(rows, tokenized)
        if doc_id != 5
        for word in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id == 5,
            "n_tokens": len(tokens),
            "n_known": sum(word in counts for word in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[word] + 0.1) / smoothed_total) for word in tokens
            ),
        }
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]
    scored = collect_dicts(
        score_corpus(make_docs_df(spark, rows), F.col("doc_id") == 5, vocabulary)
    )
    assert all(-math.inf < row["score"] < 0 for row in scored)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )


def test_empty_training_set_gives_uniform_distribution(spark, vocabulary):
    (row,) = collect_dicts(
        score_corpus(documents(spark, ["the"]), F.lit(True), vocabulary, rounds=1)
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(-2 * math.log10(vocabulary.size), rel=1e-5)
    assert score_corpus(
        documents(spark, []), F.lit(False), vocabulary, rounds=1
    ).isEmpty()


def test_sample_matches_reference_sql_and_has_low_perplexity(
    spark, sample_dir, corpus_sql
):
    scored = collect_dicts(document_likelihoods(spark, sample_dir))
    expected = corpus_sql("word_scores")
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    scores, subword_counts = np.array(
        [(r["score"], r["n_subwords"]) for r in scored if r["held_out"]]
    ).T
    assert 10 ** (-scores.sum() / subword_counts.sum()) < 100
