"""Train a causal self-attention model on a whole corpus and score every document with it.

Training is one epoch over all training documents, split into a few rounds of local SGD: each block
in a round starts from the current weights and trains independently, and Spark averages the weight
deltas. Only the weights are collected and broadcast, and the vocabulary determines their size.

Texts are processed in overlapping windows. Each token is predicted in exactly one window, from the
preceding 9 to 24 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import coalesce_zero
from devpulse.llm import attention
from devpulse.llm.attention import (
    STRIDE,
    EMBEDDING_DIM,
    WINDOW_SIZE,
    expand_row_factors,
    rowwise_dot,
)
from devpulse.llm.blocks import BLOCK_BYTES, BlockKeys, with_corpus_counts
from devpulse.llm.ragged import Ragged, sizes_to_offsets, concat_ranges, batch_slices
from devpulse.llm.subwords import Vocabulary
from devpulse.llm.tables import (
    eager_shuffle_cleanup,
    select_id_and_text,
    in_fold,
    read_corpus,
)
from devpulse.llm.words import SLICE_BYTES, factorize_words
from devpulse.session import materialize_with_metrics

TRAINING_ROUNDS = 4
TABLE_LEARNING_RATE = 0.2
LAYER_LEARNING_RATE = 0.05

# Additive smoothing for word and subword counts, so unseen tokens have nonzero probability.
SMOOTHING = 0.1

# Target number of gradient steps per block, subject to the batch size limits below.
_STEPS = 256
_MIN_BATCH, _MAX_BATCH = 8, 192
_SCORING_BATCH_SIZE = 20_000
# Weight deltas are summed in fixed point, so the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20
_END_TOKEN = 1
# Treats an embedding row as a single element, so NumPy copies it in one operation.
_ROW_DTYPE = np.dtype((np.void, EMBEDDING_DIM * np.float32().itemsize))
# Row n selects the first n predictions of a window.
_PREFIX_MASKS = np.tri(STRIDE + 1, STRIDE, -1, bool)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its ``vocabulary``, Huffman ``tree`` arrays and flattened ``weights``."""

    vocabulary: Vocabulary
    tree: tuple[np.ndarray, np.ndarray, np.ndarray]
    weights: np.ndarray


class Windows:
    """Sliding windows over token ids. Texts are left-padded with end ids so no window spans two."""

    def __init__(self, ids: Ragged, end_id: int):
        counts = -(-ids.sizes // STRIDE)
        left_pad = WINDOW_SIZE - STRIDE + 1
        offsets = sizes_to_offsets(left_pad + counts * STRIDE)
        padded = np.full(offsets[-1], end_id, ids.values.dtype)
        run_lengths = np.column_stack(
            [np.full(len(ids), left_pad), ids.sizes, counts * STRIDE - ids.sizes]
        )
        padded[np.tile([False, True, False], len(ids)).repeat(run_lengths.ravel())] = (
            ids.values
        )

        window_offsets = concat_ranges(np.zeros_like(counts), counts) * STRIDE
        self.starts = Ragged(
            np.repeat(offsets[:-1], counts) + window_offsets, sizes_to_offsets(counts)
        )
        self._filled = np.minimum(
            np.repeat(ids.sizes, counts) - window_offsets, STRIDE
        ).astype(np.uint8)
        self._from = sliding_window_view(padded, WINDOW_SIZE + 1)

    def __len__(self) -> int:
        return len(self._filled)

    def batch(
        self, rows: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the input ids, target ids and non-padding target mask of the selected windows."""
        ids = self._from[self.starts.values[rows]]
        target_mask = _PREFIX_MASKS.take(self._filled[rows], axis=0)
        return ids[:, :-1], ids[:, -STRIDE:].ravel(), target_mask.ravel()


class _Adagrad:
    """Adagrad optimizer with one squared-gradient accumulator per layer and per embedding row."""

    def __init__(self, weights: attention.Weights, lr_scale: float):
        self._weights = weights._asdict()
        self._scale = lr_scale
        self._squares = dict.fromkeys(self._weights, 1e-3)
        for name in ("tokens", "nodes"):
            self._squares[name] = np.full(len(self._weights[name]), 1e-3)
        self._slots = np.empty(
            len(weights.tokens), np.min_scalar_type(_MAX_BATCH * WINDOW_SIZE)
        )
        self._cells = np.arange(_MAX_BATCH * WINDOW_SIZE * EMBEDDING_DIM // 2).reshape(
            -1, EMBEDDING_DIM // 2
        )

    def step_layer(self, name: str, gradient: np.ndarray) -> None:
        self._squares[name] += float(np.vdot(gradient, gradient)) / gradient.size
        self._weights[name] -= (
            self._scale * LAYER_LEARNING_RATE / self._squares[name] ** 0.5 * gradient
        )

    def step_rows(self, name: str, rows: np.ndarray, gradients: np.ndarray) -> None:
        table = self._weights[name]
        squares = self._squares[name]
        # Deduplicate the row indices by keeping one occurrence of each, avoiding a full table scan.
        slots = self._slots
        positions = np.arange(len(rows), dtype=self._slots.dtype)
        slots[rows] = positions
        unique_rows = rows.compress(slots.take(rows) == positions)
        slots[unique_rows] = positions[: len(unique_rows)]
        # View the gradients as complex numbers to accumulate two floats at a time.
        flat_indices = self._cells.take(slots.take(rows), axis=0)
        updates = np.zeros((len(unique_rows), EMBEDDING_DIM), np.float32)
        np.add.at(
            updates.ravel().view("c8"),
            flat_indices.ravel(),
            gradients.ravel().view("c8"),
        )
        squares[unique_rows] = new_squares = (
            squares.take(unique_rows) + rowwise_dot(updates, updates) / EMBEDDING_DIM
        )
        updates *= expand_row_factors(
            (-self._scale * TABLE_LEARNING_RATE / np.sqrt(new_squares)).astype(
                np.float32
            ),
            updates,
        )
        updates += table.take(unique_rows, axis=0)
        table.view(_ROW_DTYPE).put(unique_rows, updates.view(_ROW_DTYPE))


def _with_native_dtype(array: np.ndarray) -> np.ndarray:
    """View ``array`` with its built-in dtype, as an unpickled dtype disables NumPy's fast paths."""
    return array.view(array.dtype.type)


def train_epoch(
    ids: Ragged, tree: tuple, initial_weights: np.ndarray, lr_scale: float, seed: list
) -> np.ndarray:
    """Train for one pass over the shuffled windows and return the updated weights.

    Each token trains one randomly sampled decision on its Huffman path, weighted by path length.
    This gives an unbiased estimate of the gradient of its full log-probability.
    """
    paths, log_odds = Ragged(*tree[:2]), tree[2]
    depths = paths.sizes
    flat_weights = _with_native_dtype(initial_weights).copy()
    rng = np.random.default_rng(seed)
    weights = attention.unpack_weights(flat_weights, len(paths))
    windows = Windows(ids, len(paths) - 1)
    optimizer = _Adagrad(weights, lr_scale)
    order = rng.permutation(len(windows))

    def train_step(rows: np.ndarray) -> None:
        inputs, targets, target_mask = windows.batch(rows)
        inputs = inputs.astype(np.intp)
        targets = targets.astype(np.intp)
        depth = depths.take(targets)
        sampled_idx = paths.starts.take(targets) + (
            rng.random(len(depth)) * depth
        ).astype(np.intp)
        decisions = paths.values.take(sampled_idx)
        nodes = (decisions >> 1).astype(np.intp)
        branches = (decisions & 1).astype(np.float32)
        activations = attention.forward(weights, inputs)
        node_vectors = weights.nodes.take(nodes, axis=0)
        logits = rowwise_dot(activations.state, node_vectors) + log_odds.take(nodes)
        errors = (np.tanh(logits / 2) - 1) / 2 + branches
        errors = expand_row_factors(
            errors * (depth * target_mask).astype(np.float32), node_vectors
        )

        d_state = np.multiply(node_vectors, errors, out=node_vectors)
        optimizer.step_rows(
            "nodes", nodes, np.multiply(errors, activations.state, out=errors)
        )
        d_embedded, layer_gradients = attention.backward(weights, activations, d_state)
        optimizer.step_rows("tokens", inputs.ravel(), d_embedded)
        for name, gradient in layer_gradients.items():
            optimizer.step_layer(name, gradient)

    batch_size = np.clip(len(windows) // _STEPS, _MIN_BATCH, _MAX_BATCH)
    for start in range(0, len(windows), batch_size):
        train_step(order[start : start + batch_size])
    return flat_weights


class Scorer:
    """Scores texts with a trained model. Initialized once per task and reused across batches."""

    def __init__(self, tree: tuple, flat_weights: np.ndarray):
        paths = Ragged(*tree[:2])
        log_odds = _with_native_dtype(tree[2])
        self._weights = attention.unpack_weights(
            _with_native_dtype(flat_weights), len(paths)
        )
        self._predictor = attention.Predictor(self._weights, paths, log_odds)
        self._buffer = np.empty(
            (_SCORING_BATCH_SIZE * STRIDE, EMBEDDING_DIM), flat_weights.dtype.type
        )

    def log10_probabilities(self, ids: Ragged) -> np.ndarray:
        """Return the log10 probability of each text's token ids."""
        windows = Windows(ids, len(self._weights.tokens) - 1)
        totals = np.zeros(len(windows))
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            rows = slice(start, start + _SCORING_BATCH_SIZE)
            inputs, targets, target_mask = windows.batch(rows)
            log_probs = self._predictor.log_probabilities(self._states(inputs), targets)
            totals[rows] = (log_probs * target_mask).reshape(-1, STRIDE) @ np.ones(
                STRIDE
            )
        return windows.starts.sum(totals) / np.log(10)

    def _states(self, inputs: np.ndarray) -> np.ndarray:
        state = self._buffer[: len(inputs) * STRIDE]
        for start in range(0, len(inputs), _MAX_BATCH):
            rows = slice(start * STRIDE, (start + _MAX_BATCH) * STRIDE)
            state[rows] = attention.forward(
                self._weights, inputs[start : start + _MAX_BATCH]
            ).state
        return state


def _sum_by_index(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``index`` into a dense vector of length ``size``."""
    sums = df.groupBy("index").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(sums["index"].to_numpy(), sums["amount"].to_numpy(), size)


def _to_sparse(amounts: np.ndarray) -> dict:
    index = np.flatnonzero(amounts != 0)
    return {"index": index, "amount": amounts[index].astype(np.int64)}


def train_language_model(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    rounds: int = TRAINING_ROUNDS,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``ids`` of all rows, assigning each ``block`` to one of the ``rounds``.

    The weights depend only on the block contents and ``seed``. Empty input yields a uniform
    distribution over tokens.
    """
    sc = encoded.sparkSession.sparkContext
    sparse_schema = "index long, amount long"
    vocab_size = vocabulary.size
    dtype = vocabulary.dtype

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = Ragged.from_bytes(batch["ids"], dtype).values
            for start in range(0, len(ids), SLICE_BYTES):
                counts += np.bincount(
                    ids[start : start + SLICE_BYTES], minlength=vocab_size
                )
        yield pa.record_batch(_to_sparse(counts))

    counts = _sum_by_index(
        encoded.select("ids").mapInArrow(count_ids, sparse_schema), vocab_size
    )
    paths, log_odds = attention.build_huffman_tree(counts + SMOOTHING)
    tree_bc = sc.broadcast((paths.values, paths.offsets, log_odds))

    def compute_mean_delta(round_idx: int, weights_bc: Broadcast) -> np.ndarray:
        def train_block(block: pa.Table) -> pa.Table:
            ids = Ragged.from_bytes(block.sort_by("ids")["ids"], dtype)
            block_seed = [seed, block["block"][0].as_py()]
            trained = train_epoch(
                ids,
                tree_bc.value,
                weights_bc.value,
                (1 + round_idx) ** -0.5,
                block_seed,
            )
            changed_idx = np.flatnonzero(trained != weights_bc.value)
            quantized = np.rint(
                (trained[changed_idx] - weights_bc.value[changed_idx])
                / _FIXED_POINT_UNIT
            ).astype(np.int64)
            # Append an extra entry that sums to the block count, for averaging.
            index = np.append(changed_idx, len(trained))
            amount = np.append(quantized, 1)
            return pa.table({"index": index, "amount": amount})

        blocks = encoded.where(F.col("block") % rounds == round_idx).select(
            "block", "ids"
        )
        deltas = blocks.groupBy("block").applyInArrow(train_block, sparse_schema)
        total = _sum_by_index(deltas, len(weights_bc.value) + 1)
        weights_bc.destroy()
        return (total[:-1] * _FIXED_POINT_UNIT / max(total[-1], 1)).astype(np.float32)

    weights = attention.init_weights(vocab_size, seed)
    for round_idx in range(rounds):
        weights = weights + compute_mean_delta(round_idx, sc.broadcast(weights))
    return LanguageModel(vocabulary, tree_bc.value, weights)


def log_probability(spark: SparkSession, model: LanguageModel, ids: Column) -> Column:
    """Return a column with the log10 probability of each encoded text in ``ids``."""
    model_bc = spark.sparkContext.broadcast((model.tree, model.weights))
    dtype = model.vocabulary.dtype

    @F.arrow_udf("double")
    def score_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = Scorer(*model_bc.value).log10_probabilities
        for texts in batches:
            chunks = batch_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
            scores = [score(Ragged.from_bytes(texts[chunk], dtype)) for chunk in chunks]
            yield pa.array(np.concatenate(scores))

    return score_ids(ids)


def _count_block_words(block: pa.Table) -> BlockKeys:
    """Dictionary-encode a block's words and end token, counting them in training texts only."""
    hashes, words = factorize_words(pc.ascii_lower(block["text"]))
    tokens = words.ended_by(len(hashes))
    is_train = np.repeat(~block["held_out"].to_numpy(), tokens.sizes)
    return BlockKeys(
        np.append(hashes, _END_TOKEN), tokens, np.bincount(tokens.values, is_train)
    )


def _encode_block(
    block: pa.Table, tokens: Ragged, counts: np.ndarray, vocabulary: Vocabulary
) -> pa.Table:
    ids = vocabulary.encode(pc.ascii_lower(block["text"]))
    return pa.table(
        {name: block[name] for name in ("block", "doc_id", "held_out")}
        | {
            "n_tokens": tokens.sizes,
            "n_known": tokens.count((counts > 0).take(tokens.values)),
            "log_counts": tokens.sum(np.log10(counts + SMOOTHING).take(tokens.values)),
            # Each occurrence contributes 1 / count, so the total is the distinct word count.
            "distinct_share": tokens.sum(
                (1 / np.maximum(counts, 1)).take(tokens.values)
            ),
            "n_subwords": ids.sizes,
            "ids": ids.to_bytes(),
        }
    )


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    rounds: int = TRAINING_ROUNDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score the full text of every row.

    ``score`` is the attention model's log10 probability of the ASCII-lowercased text, encoded as
    ``n_subwords`` ids. ``base_score`` is a baseline from a smoothed word unigram model. The text
    has ``n_tokens`` words including the end token, of which ``n_known`` occur in the training set,
    whose size is ``train_tokens``.

    Null text is treated as empty and scored on its end token alone. Duplicate rows are counted and
    returned separately regardless of id, and a null ``held_out`` is treated as false. Other columns
    are ignored. Empty input yields an empty result.
    """
    input_df = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    schema = (
        "block long, doc_id long, held_out boolean, n_tokens long, n_known long, "
        "log_counts double, distinct_share double, n_subwords long, ids binary"
    )
    encode = partial(_encode_block, vocabulary=vocabulary)
    is_train = ~F.col("held_out")
    with eager_shuffle_cleanup(docs.sparkSession):
        encoded, train_metrics = materialize_with_metrics(
            with_corpus_counts(
                input_df, _count_block_words, encode, schema, True, block_bytes
            ),
            tokens=coalesce_zero(F.sum(F.when(is_train, F.col("n_tokens")))),
            distinct=coalesce_zero(F.sum(F.when(is_train, F.col("distinct_share")))),
        )
        model = train_language_model(encoded.where(is_train), vocabulary, rounds)

    smoothed_total = train_metrics["tokens"] + SMOOTHING * (
        round(train_metrics["distinct"]) + 1
    )
    return encoded.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_metrics["tokens"]).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(smoothed_total))
        ).alias("base_score"),
        log_probability(docs.sparkSession, model, F.col("ids")).alias("score"),
        "n_subwords",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return every document's log10 probability, with 10% of them ``held_out`` from training."""
    return score_corpus(
        read_corpus(spark, data_dir), in_fold(10, 0), Vocabulary(vocabulary)
    )
