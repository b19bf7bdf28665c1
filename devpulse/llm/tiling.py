"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 16
_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


class Tile(NamedTuple):
    """A span of ``length`` tokens shared by a test item and a document."""

    item_start: int
    doc_start: int
    length: int


def _rolling_hashes(tokens: dict[int, int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and hash of every window of ``length`` contiguous tokens."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    rolling_hash = run_length = 0
    for position, token in tokens.items():
        if position - 1 not in tokens:
            rolling_hash = run_length = 0
        run_length += 1
        outgoing_term = (
            tokens[position - length] * base_power if run_length > length else 0
        )
        rolling_hash = (
            rolling_hash * _HASH_BASE + token - outgoing_term
        ) % _HASH_MODULUS
        if run_length >= length:
            yield position - length + 1, rolling_hash


def _find_maximal_matches(
    item: dict[int, int], doc: dict[int, int], min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` tokens that cannot be extended in either direction."""

    def tokens_match(item_pos: int, doc_pos: int) -> bool:
        return item_pos in item and item[item_pos] == doc.get(doc_pos)

    starts_by_hash = defaultdict(list)
    for start, rolling_hash in _rolling_hashes(item, min_length):
        starts_by_hash[rolling_hash].append(start)
    for doc_start, rolling_hash in (
        _rolling_hashes(doc, min_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(rolling_hash, ()):
            if not tokens_match(item_start - 1, doc_start - 1):
                length = 0
                while tokens_match(item_start + length, doc_start + length):
                    length += 1
                if length >= min_length:
                    yield Tile(item_start, doc_start, length)


def greedy_string_tiling(
    item_tokens: Sequence[int], doc_tokens: dict[int, int], min_length: int
) -> list[Tile]:
    """Tile an item with the longest matches first, using each item and document token at most once.

    ``doc_tokens`` maps positions to tokens and may omit tokens that cannot match. Tiles have at
    least ``min_length`` tokens. Ties are broken by earliest start in the item, then in the document.
    """
    # Tokens are marked as tiled by deleting them from these dicts.
    item = dict(enumerate(item_tokens))
    doc = dict(sorted(doc_tokens.items()))
    tiles, search_length = [], max(min_length, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = [
            (-length, i, j)
            for i, j, length in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(heap)
        while heap and len(item) >= search_length:
            neg_length, item_start, doc_start = heapq.heappop(heap)
            unmarked = [
                item_start + offset in item and doc_start + offset in doc
                for offset in range(-neg_length)
            ]
            if all(unmarked):
                tiles.append(Tile(item_start, doc_start, -neg_length))
                for offset in range(-neg_length):
                    del item[item_start + offset], doc[doc_start + offset]
                continue
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= search_length:
                    heapq.heappush(heap, (-length, item_start, doc_start))
                item_start, doc_start = item_start + length, doc_start + length
        if search_length == min_length:
            return tiles
        search_length = max(min_length, search_length // 2)
