"""Tokenize text with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from devpulse.llm.ragged import Ragged, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so longer pieces are encoded in chunks.
MAX_PIECE_LENGTH = 2048

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """A vocabulary loaded from a ``.tiktoken`` file, plus a final end-of-text token, ``end_id``.

    The default file is read from the ``TOKENIZER_DIR`` directory. The file's contents are
    serialized with the tasks, so executors do not need a local copy.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a vocabulary file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        self._ranks = file.read_bytes()
        self.end_id = max(map(int, self._ranks.split()[1::2])) + 1
        self.size = self.end_id + 1
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_loaded"}

    @cached_property
    def _loaded(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The encoder and the byte length of each token."""
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        token_lengths = np.zeros(self.size, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        settings = {
            "pat_str": SPLIT_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding("corpus", **settings), token_lengths

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, skipping end-of-text tokens."""
        return self._loaded[0].decode(ids[ids != self.end_id].tolist())

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Losslessly encode each text as token ids followed by ``end_id``.

        Tokens never cross the boundary at a word's leading space, so texts are split there and
        each distinct piece is encoded only once.
        """
        text = Ragged.from_bytes(texts, np.uint8)
        data = text.values
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        before_word = np.zeros(len(data) + 1, bool)
        before_word[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
        is_boundary = before_word.copy()
        is_boundary[text.offsets] = True
        pieces = Ragged(data, np.flatnonzero(is_boundary))

        distinct = pieces.to_bytes().dictionary_encode()
        indices = distinct.indices.to_numpy()
        batchable = np.zeros(len(distinct.dictionary), bool)
        sizes = pieces.sizes
        batchable[indices] = (
            before_word[pieces.starts] & (sizes > 1) & (sizes <= MAX_PIECE_LENGTH)
        )
        batched = self._encode_together(distinct.dictionary.filter(batchable))
        unbatched = self._encode_apart(distinct.dictionary.filter(~batchable))

        sizes = np.concatenate([batched.sizes, unbatched.sizes])
        encoded = Ragged(
            np.concatenate([batched.values, unbatched.values]), sizes_to_offsets(sizes)
        )
        rows = (
            np.where(
                batchable, np.cumsum(batchable), len(batched) + np.cumsum(~batchable)
            )
            - 1
        )
        ids = encoded.take(rows[indices])
        offsets = ids.offsets[np.searchsorted(pieces.offsets, text.offsets)]
        return Ragged(ids.values, offsets).ended_by(self.end_id)

    def _encode_together(self, pieces: pa.Array) -> Ragged:
        encoder, token_lengths = self._loaded
        text = Ragged.from_bytes(pieces, np.uint8)
        ids = encoder.encode_to_numpy(
            text.values.tobytes().decode(), disallowed_special=()
        )
        offsets = np.searchsorted(sizes_to_offsets(token_lengths[ids]), text.offsets)
        return Ragged(ids.astype(self.dtype), offsets)

    def _encode_apart(self, pieces: pa.Array) -> Ragged:
        encode = self._loaded[0].encode_ordinary

        def encode_piece(piece: str) -> list[int]:
            starts = range(0, len(piece), MAX_PIECE_LENGTH)
            return [
                token
                for i in starts
                for token in encode(piece[i : i + MAX_PIECE_LENGTH])
            ]

        return Ragged.of(
            [encode_piece(piece.decode()) for piece in pieces.to_pylist()], self.dtype
        )
