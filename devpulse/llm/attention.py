"""Batched forward and backward passes for a small causal self-attention language model.

One attention head with learned relative positions and a feed-forward layer produce a hidden state
for each token. The next token is predicted by hierarchical softmax over a Huffman tree of the
vocabulary. This gives an exact probability with about ten dot products, instead of one per
vocabulary token.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

from devpulse.llm.ragged import Ragged, sizes_to_offsets

EMBEDDING_DIM = 16
HIDDEN_DIM = 32

# Only the last STRIDE positions of a window produce predictions. Earlier ones provide context.
WINDOW_SIZE = 24
STRIDE = 16

_RELATIVE_POSITIONS = np.arange(WINDOW_SIZE - STRIDE, WINDOW_SIZE)[:, None] - np.arange(
    WINDOW_SIZE
)
_CAUSAL_MASK = _RELATIVE_POSITIONS >= 0
# Clipping bounds that keep exponentials from overflowing or underflowing.
_MAX_SCORE = 30
_MAX_LOG_ODDS = 80
# A target token that occurs at least this often in a batch gets its own matrix multiplication.
_NUM_FREQUENT = 32
# Converts natural logarithms to base 2, because exp2 is cheaper than exp.
_LOG2_E = math.log2(math.e)


class Weights(NamedTuple):
    """Model weights, stored as views into one flat parameter vector."""

    tokens: np.ndarray
    nodes: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    expand: np.ndarray
    project: np.ndarray
    offset: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. ``queries`` give base-2 scores; ``state`` has a row per prediction."""

    embedded: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    state: np.ndarray


def _weight_shapes(vocab_size: int) -> list[tuple[int, ...]]:
    embedding_shapes = [(vocab_size, EMBEDDING_DIM), (vocab_size - 1, EMBEDDING_DIM)]
    square_shape = (EMBEDDING_DIM, EMBEDDING_DIM)
    return [
        *embedding_shapes,
        square_shape,
        square_shape,
        (WINDOW_SIZE,),
        (EMBEDDING_DIM, HIDDEN_DIM),
        (HIDDEN_DIM, EMBEDDING_DIM),
        (EMBEDDING_DIM,),
    ]


def unpack_weights(flat_weights: np.ndarray, vocab_size: int) -> Weights:
    """Split ``flat_weights`` into per-layer views for a vocabulary of ``vocab_size`` tokens."""
    shapes = _weight_shapes(vocab_size)
    parts = np.split(
        flat_weights, sizes_to_offsets([math.prod(shape) for shape in shapes])[1:-1]
    )
    return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def init_weights(vocab_size: int, seed: int) -> np.ndarray:
    """Return random initial weights with which the model predicts the unigram distribution."""
    num_params = sum(map(math.prod, _weight_shapes(vocab_size)))
    flat_weights = np.random.default_rng(seed).standard_normal(
        num_params, np.float32
    ) / np.float32(EMBEDDING_DIM**0.5)
    weights = unpack_weights(flat_weights, vocab_size)
    weights.nodes[:] = 0
    weights.distance[:] = -np.log1p(np.arange(WINDOW_SIZE))
    return flat_weights


def build_huffman_tree(counts: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each token's path as ``2 * node + branch``, and each node's log odds of branch 0."""
    vocab_size = len(counts)
    heap = sorted(zip(counts.tolist(), range(vocab_size)))
    parent_edges = np.full(2 * vocab_size - 1, -1, np.int32)
    log_odds = np.zeros(vocab_size - 1, np.float32)
    for node in range(vocab_size - 1):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parent_edges[left], parent_edges[right] = 2 * node, 2 * node + 1
        log_odds[node] = math.log(left_count / right_count)
        heapq.heappush(heap, (left_count + right_count, vocab_size + node))

    levels = [parent_edges[:vocab_size]]
    while (levels[-1] >= 0).any():
        levels.append(
            np.where(levels[-1] >= 0, parent_edges[vocab_size + levels[-1] // 2], -1)
        )
    paths = np.column_stack(levels)
    return (
        Ragged(paths[paths >= 0], sizes_to_offsets((paths >= 0).sum(axis=1))),
        log_odds,
    )


def _chunk_rows(rows: np.ndarray) -> np.ndarray:
    """Reshape ``rows`` into a stack of matrices small enough for the fastest multiplication."""
    return rows.reshape(STRIDE, -1, rows.shape[-1])


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_chunk_rows(rows) @ np.ascontiguousarray(matrix)).reshape(len(rows), -1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_chunk_rows(left).mT @ _chunk_rows(right)).sum(axis=0)


def forward(weights: Weights, windows: np.ndarray) -> Activations:
    """Run the forward pass on a matrix of token ids with ``WINDOW_SIZE`` columns."""
    embedded = weights.tokens.take(windows, axis=0)
    query_inputs = embedded[:, -STRIDE:].reshape(-1, EMBEDDING_DIM)
    queries = _chunked_matmul(query_inputs, weights.query * _LOG2_E).reshape(
        -1, STRIDE, EMBEDDING_DIM
    )

    keys = np.ascontiguousarray(embedded.mT)
    attention = queries @ keys
    np.exp2(
        attention.clip(-_MAX_SCORE * _LOG2_E, _MAX_SCORE * _LOG2_E, out=attention),
        out=attention,
    )
    attention *= np.exp(weights.distance).take(_RELATIVE_POSITIONS) * _CAUSAL_MASK
    row_sums = attention.reshape(-1, WINDOW_SIZE) @ np.ones(
        WINDOW_SIZE, attention.dtype
    )
    attention *= expand_row_factors(1 / row_sums, attention)

    context = (attention @ embedded).reshape(-1, EMBEDDING_DIM)
    attended = _chunked_matmul(context, weights.value)
    attended += query_inputs
    hidden = _chunked_matmul(attended, weights.expand)
    # Apply ReLU and the bias on long rows, as NumPy is slow to broadcast a scalar or a short row.
    long_rows = hidden.reshape(STRIDE // 4, -1)
    np.maximum(long_rows, np.zeros(long_rows.shape[1], hidden.dtype), out=long_rows)
    state = _chunked_matmul(hidden, weights.project)
    state += attended
    long_rows = state.reshape(STRIDE // 4, -1)
    long_rows += weights.offset[None].repeat(4 * len(windows), axis=0).ravel()
    return Activations(
        embedded,
        keys,
        query_inputs,
        queries,
        attention,
        context,
        attended,
        hidden,
        state,
    )


def backward(
    weights: Weights, activations: Activations, d_state: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Backpropagate ``d_state`` and return gradients for the embedded windows and layer weights."""
    d_hidden = _chunked_matmul(d_state, weights.project.T)
    d_hidden *= activations.hidden > 0
    d_attended = _chunked_matmul(d_hidden, weights.expand.T)
    d_attended += d_state
    d_context = _chunked_matmul(d_attended, weights.value.T).reshape(
        -1, STRIDE, EMBEDDING_DIM
    )

    d_scores = d_context @ activations.keys
    d_scores -= expand_row_factors(
        rowwise_dot(d_context.reshape(-1, EMBEDDING_DIM), activations.mixed), d_scores
    )
    d_scores *= activations.attention
    d_queries = (d_scores @ activations.embedded).reshape(-1, EMBEDDING_DIM)

    d_embedded = d_scores.mT @ activations.queries
    d_embedded *= 1 / _LOG2_E
    d_embedded += activations.attention.mT @ d_context
    d_query_inputs = _chunked_matmul(d_queries, weights.query.T)
    d_query_inputs += d_attended
    d_embedded[:, -STRIDE:] += d_query_inputs.reshape(-1, STRIDE, EMBEDDING_DIM)
    d_position_bias = np.ones(len(d_scores), d_scores.dtype) @ d_scores.reshape(
        len(d_scores), -1
    )
    return d_embedded, {
        "query": _sum_outer_products(activations.own, d_queries),
        "value": _sum_outer_products(activations.mixed, d_attended),
        "distance": np.bincount(
            _RELATIVE_POSITIONS[_CAUSAL_MASK], d_position_bias[_CAUSAL_MASK.ravel()]
        ),
        "expand": _sum_outer_products(activations.attended, d_hidden),
        "project": _sum_outer_products(activations.hidden, d_state),
        "offset": np.ones(len(d_state), d_state.dtype) @ d_state,
    }


def expand_row_factors(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Repeat each factor along its row of ``rows``, which is faster than broadcasting it."""
    return factors.repeat(rows.shape[-1]).reshape(rows.shape)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of each pair of corresponding rows."""
    return np.einsum("ij,ij->i", left, right)


def _neg_log_prob(neg_logits: np.ndarray) -> np.ndarray:
    """Convert negated base-2 logits to negative natural log-probabilities, in place."""
    np.exp2(
        neg_logits.clip(
            -_MAX_LOG_ODDS * _LOG2_E, _MAX_LOG_ODDS * _LOG2_E, out=neg_logits
        ),
        out=neg_logits,
    )
    return np.log1p(neg_logits, out=neg_logits)


class Predictor:
    """Hierarchical softmax scorer that precomputes branch parameters for reuse across batches."""

    def __init__(self, weights: Weights, paths: Ragged, log_odds: np.ndarray):
        self._paths = paths
        self._vectors = (
            np.hstack([-weights.nodes, weights.nodes]).reshape(-1, EMBEDDING_DIM)
            * _LOG2_E
        )
        self._priors = np.column_stack([-log_odds, log_odds]).ravel() * _LOG2_E

    def log_probabilities(self, state: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of the target token for each state."""
        order = np.argsort(targets, kind="stable")
        log_probs = np.empty(len(targets), state.dtype)
        tokens = np.arange(len(self._paths), dtype=targets.dtype)
        rows_by_token = Ragged(
            order, np.append(targets.take(order).searchsorted(tokens), len(order))
        )
        counts = rows_by_token.sizes

        frequent_tokens = np.flatnonzero(counts >= _NUM_FREQUENT)
        paths = self._paths.take(frequent_tokens)
        vectors = paths.like(self._vectors.take(paths.values, axis=0))
        priors = paths.like(self._priors.take(paths.values)[:, None])
        minus_ones = paths.like(np.full(len(paths.values), -1, state.dtype))
        for i, token in enumerate(frequent_tokens.tolist()):
            rows = rows_by_token[token]
            neg_logits = vectors[i] @ state.take(rows, axis=0).T
            neg_logits += priors[i]
            log_probs[rows] = minus_ones[i] @ _neg_log_prob(neg_logits)

        rare_rows = rows_by_token.take(
            np.flatnonzero((counts > 0) & (counts < _NUM_FREQUENT))
        ).values
        paths = self._paths.take(targets[rare_rows])
        states = state.take(rare_rows, axis=0).repeat(paths.sizes, axis=0)
        neg_logits = rowwise_dot(states, self._vectors.take(paths.values, axis=0))
        log_probs[rare_rows] = -paths.sum(
            _neg_log_prob(neg_logits + self._priors.take(paths.values))
        )
        return log_probs
