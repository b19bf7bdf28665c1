"""Vectorised tokenization and 64-bit hashing of words and n-grams from raw text bytes."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from devpulse.llm.memory import release_memory
from devpulse.llm.ragged import (
    Ragged,
    to_contiguous_array,
    sizes_to_offsets,
    concat_ranges,
    batch_slices,
)
from devpulse.llm.tables import sanitized_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LINE_FEED = ord("\n")

# Bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2**20

# Non-ASCII quotation marks, dashes, sentence punctuation and spaces that delimit words.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)

_MAX_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)
_HASH_BASE = 0x2545F4914F6CDD1D
_INVERSE_HASH_BASE = np.uint64(pow(_HASH_BASE, -1, 2**64)).astype(np.int64)


def is_in_charset(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that are among the ASCII ``characters``."""
    table = bytearray(256)
    for code in characters.encode("ascii"):
        table[code] = True
    return np.frombuffer(data.tobytes().translate(table), bool)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    # Shifts and multipliers are taken from SplitMix64.
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data``. Short ranges are vectorised, eight bytes at a time."""
    sizes = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    hashes = mix64(
        (int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        ^ sizes * _HASH_BASE
    )

    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining = sizes[pending] - offset
        chunks = (
            int64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    bounds = zip(starts[pending].tolist(), ends[pending].tolist())
    view = memoryview(padded)
    fallback_hashes = [
        xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds
    ]
    hashes[pending] = np.array(fallback_hashes, np.uint64).view(np.int64)
    return hashes


@dataclass(frozen=True, eq=False)
class Words:
    """A batch of tokenized texts.

    ``text`` holds each text's bytes plus a trailing line feed, and ``hashes`` holds its word
    hashes. ``starts`` and ``ends`` are the byte offsets of each word in ``text.values``.
    """

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged

    def line_ends(self) -> np.ndarray:
        """Return the offset of each line feed in ``text.values``."""
        return np.flatnonzero(self.text.values == LINE_FEED)

    def by_line(self) -> Ragged:
        """Return the word hashes grouped into one row per line."""
        offsets = np.concatenate([[0], np.searchsorted(self.starts, self.line_ends())])
        return Ragged(self.hashes.values, offsets)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: str = string.whitespace
) -> Words:
    """Split texts into words on ``separators``. The default is equivalent to ``WORD_PATTERN``."""
    binary_type = pa.large_binary()
    newline_args = pa.scalar(b"", binary_type), pa.scalar(b"\n", binary_type)
    terminated = pc.binary_join_element_wise(
        to_contiguous_array(texts, binary_type), *newline_args
    )
    text = Ragged.from_bytes(terminated, np.uint8)
    boundaries = np.flatnonzero(
        np.diff(is_in_charset(text.values, separators), prepend=True)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = hash_bytes(text.values, starts, ends)
    return Words(
        text, starts, ends, Ragged(hashes, np.searchsorted(starts, text.offsets))
    )


def factorize_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, Ragged]:
    """Dictionary-encode words, returning the vocabulary hashes and each text's indices into them.

    Produces the same words and hashes as ``split_words``, but hashes each distinct word only once.
    """
    tokens = pc.ascii_split_whitespace(to_contiguous_array(texts, pa.large_string()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = Ragged.from_bytes(encoded.dictionary, np.uint8)
    # Leading or trailing whitespace produces an empty token.
    is_word = vocabulary.sizes > 0
    indices = encoded.indices.to_numpy()
    words = Ragged((np.cumsum(is_word) - 1).take(indices), tokens.offsets.to_numpy())
    hashes = hash_bytes(vocabulary.values, vocabulary.starts, vocabulary.offsets[1:])
    return hashes[is_word], words.where(is_word.take(indices))


def hash_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Hash the words of each text, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    return split_words(normalized, string.whitespace + string.punctuation).hashes


def hash_runs(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Compute the Karp-Rabin hash of each span of ``words``, at a cost independent of span length."""
    prefix_sums = sizes_to_offsets(words * np.cumprod(np.full(len(words), _HASH_BASE)))
    inverse_powers = np.cumprod(np.full(len(words), _INVERSE_HASH_BASE))
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_ngrams(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words within each row, in order."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        hash_runs(words.values, concat_ranges(words.starts, counts), width),
        sizes_to_offsets(counts),
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Like ``hash_ngrams``, but a non-empty row shorter than ``width`` produces one shingle."""
    widths = np.clip(words.sizes, 1, width)
    counts = words.sizes - widths + 1
    hashes = hash_runs(
        words.values, concat_ranges(words.starts, counts), np.repeat(widths, counts)
    )
    return Ragged(hashes, sizes_to_offsets(counts))


def map_texts(func: Callable[[pa.Array], dict], schema: str) -> Column:
    """Apply ``func`` to the ``text`` column one slice at a time and return a struct column."""

    @F.arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        release_memory()
        slices = batch_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        results = [
            pa.record_batch(func(texts[row_slice])).to_struct_array()
            for row_slice in slices
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return process_batch.asNondeterministic()(sanitized_text())
