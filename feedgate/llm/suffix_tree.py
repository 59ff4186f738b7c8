"""Suffix subtree construction and maximal repeat detection for a group of suffixes."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """A compacted trie over the rows of a matrix, stored as sorted leaves and an LCP array.

    ``fork_depths[i]`` is the depth of the lowest common ancestor of leaves ``i - 1`` and ``i``,
    i.e. the length of their longest common prefix (LCP). Each internal node therefore corresponds
    to a maximal run of leaves whose LCP values are at least the node's depth.
    """

    def __init__(self, suffixes: np.ndarray):
        sort_keys = suffixes.view(f"V{suffixes.shape[1] * suffixes.itemsize}").ravel()
        self.leaves = np.argsort(sort_keys)
        ordered = suffixes[self.leaves]
        self.fork_depths = np.concatenate(
            ([-1], (ordered[1:] != ordered[:-1]).argmax(axis=1))
        )

    @classmethod
    def of_runs(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ) -> SuffixTree:
        """Build a tree from runs read in direction ``step``, each with a unique terminator."""
        depths = np.arange(lengths.max() + 1)
        run_symbols = symbols.take(starts[:, None] + step * depths, mode="clip")
        terminators = -1 - np.arange(len(starts), dtype=symbols.dtype)
        return cls(
            np.where(depths < lengths[:, None], run_symbols, terminators[:, None])
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each suffix, the id of the first node on its path at ``depth`` or deeper."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.fork_depths < depth) - 1
        return node_ids


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray, left_lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the suffixes that start within a repeat of ``window`` symbols, and each repeat's extent.

    Entry ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``: ``left_lengths[i]`` symbols of left
    context followed by the suffix. Leaves under one internal node match to the right up to its
    depth; those that also share a node in the tree of reversed left contexts match to the left up
    to that node's depth. Returns the matching indices, with start and stop offsets in each entry.
    """
    suffix_starts = offsets[:-1] + left_lengths
    right_lengths = offsets[1:] - suffix_starts
    forward_tree = SuffixTree.of_runs(symbols, suffix_starts, right_lengths, 1)
    reverse_tree = SuffixTree.of_runs(symbols, suffix_starts - 1, left_lengths, -1)

    left_extent = np.zeros_like(right_lengths)
    right_extent = np.zeros_like(right_lengths)
    for left in range(left_lengths.max() + 1):
        right = window - left
        candidates = np.flatnonzero((left_lengths >= left) & (right_lengths >= right))
        node_keys = (
            forward_tree.nodes_at(right) * len(left_lengths)
            + reverse_tree.nodes_at(left)
        )[candidates]
        _, group_idx, group_sizes = np.unique(
            node_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[group_sizes[group_idx] > 1]
        left_extent[repeated] = left
        right_extent[repeated] = np.maximum(right_extent[repeated], right)
    match_idx = np.flatnonzero(right_extent)
    return (
        match_idx,
        (left_lengths - left_extent)[match_idx],
        (left_lengths + right_extent)[match_idx],
    )
