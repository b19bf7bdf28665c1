"""Task-local helpers to compare two bounded lists of sets: overlaps and connected components."""

from __future__ import annotations

import numpy as np

from devpulse.llm.ragged import Ragged, sizes_to_offsets, batch_slices

# Cost ratio: a matrix product computes this many cells in the time it takes to enumerate one pair.
_CELLS_PER_PAIR = 256
_MAX_CELLS_PER_BATCH = 2**21


def overlap_matrix(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    Values shared by many pairs are counted by matrix multiplication, the rest by enumerating pairs.
    """
    values, codes = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left, right = left.like(codes[: len(left.values)]), right.like(
        codes[len(left.values) :]
    )
    left_counts, right_counts = (
        np.bincount(side.values, minlength=len(values)) for side in (left, right)
    )
    is_frequent = left_counts * right_counts * _CELLS_PER_PAIR > len(left) * len(right)

    def filter_and_reindex(mask: np.ndarray) -> tuple[Ragged, Ragged, int]:
        new_codes = np.cumsum(mask) - 1
        sides = (side.where(mask[side.values]) for side in (left, right))
        return *(side.like(new_codes[side.values]) for side in sides), int(mask.sum())

    return _count_overlaps_matmul(
        *filter_and_reindex(is_frequent)
    ) + _count_overlaps_pairwise(*filter_and_reindex(~is_frequent))


def _count_overlaps_matmul(left: Ragged, right: Ragged, n_values: int) -> np.ndarray:
    width = max(1, min(n_values, _MAX_CELLS_PER_BATCH // max(len(left), len(right), 1)))

    def build_incidence(sets: Ragged, start: int) -> np.ndarray:
        chunk = sets.where((sets.values >= start) & (sets.values < start + width))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[chunk.owners, chunk.values - start] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_values, width):
        overlaps += (
            build_incidence(left, start) @ build_incidence(right, start).T
        ).astype(np.int64)
    return overlaps


def _count_overlaps_pairwise(left: Ragged, right: Ragged, n_values: int) -> np.ndarray:
    counts = np.bincount(right.values, minlength=n_values)
    inverted_index = Ragged(
        right.owners[np.argsort(right.values)], sizes_to_offsets(counts)
    )
    row_offsets = left.owners * len(right)
    overlaps = np.zeros(len(left) * len(right), np.int64)
    for chunk in batch_slices(counts[left.values], _MAX_CELLS_PER_BATCH):
        matches = inverted_index.take(left.values[chunk])
        flat_indices = np.repeat(row_offsets[chunk], matches.sizes) + matches.values
        overlaps += np.bincount(flat_indices, minlength=len(overlaps))
    return overlaps.reshape(len(left), len(right))


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest id in its connected component. Edges are undirected."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels
