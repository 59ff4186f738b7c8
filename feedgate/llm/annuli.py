"""Numeric routines for a pivot-distance index: distances, score bounds and running top-k matches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from feedgate.llm.ragged import item_view, parent_indices, concat_ranges

NO_SCORE = np.iinfo(np.int64).min
_ANNULUS_VECTORS = 256
_KMEANS_ITERATIONS = 8
# Bounds are padded by this fraction of their squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Run:
    """Integer vectors sorted by index key: nearest pivot, then distance to that pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> Run:
        ids = np.frombuffer(row["ids"], "<i8")
        vectors = np.frombuffer(row["vectors"], row["item_type"]).reshape(len(ids), -1)
        keys = np.frombuffer(row["pivots"], "<i4"), np.frombuffer(
            row["distances"], "<f8"
        )
        return cls(ids, vectors, *keys)

    def to_row(self) -> dict:
        """Serialize the arrays with min/max statistics, using the smallest dtype for the vectors."""
        item_type = np.min_scalar_type(
            -int(np.abs(self.vectors).max()) - 1
        ).newbyteorder("<")
        return {
            "pivot": int(self.pivots[0]),
            "near": self.distances.min(),
            "far": self.distances.max(),
            "max_square": self.squares.max(),
            "ids": self.ids.astype("<i8").tobytes(),
            "item_type": item_type.str,
            "vectors": self.vectors.astype(item_type).tobytes(),
            "pivots": self.pivots.astype("<i4").tobytes(),
            "distances": self.distances.astype("<f8").tobytes(),
        }

    @cached_property
    def squares(self) -> np.ndarray:
        return _squared_norms(self.vectors)


class TopKMatches:
    """The running top ``k`` matches for each query in a run, subject to its minimum score."""

    def __init__(self, queries: Run, min_scores: np.ndarray, k: int):
        self.queries, self._floors = queries, min_scores
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)
        self.scored_pairs = 0

    def search(self, shard: Run, pivot: np.ndarray) -> None:
        """Search the shard's annuli best-first, pruning those that cannot improve a query's top k."""
        starts = np.arange(0, len(shard.ids), _ANNULUS_VECTORS)
        inner_radii = shard.distances[starts]
        outer_radii = np.maximum.reduceat(shard.distances, starts)
        pivot_dists = distances(self.queries.vectors, pivot[None])
        min_dists = np.maximum(
            0, np.maximum(inner_radii - pivot_dists, pivot_dists - outer_radii)
        )
        max_sq_norms = np.maximum.reduceat(shard.squares, starts)
        bounds = (
            _padded_squared_norms(self.queries, max_sq_norms, pivot[None])
            - min_dists**2
        ) / 2

        query_idx = np.arange(len(bounds))
        for next_annulus in np.argsort(-bounds, axis=1).T:
            query_idx = query_idx[
                bounds[query_idx, next_annulus[query_idx]] >= self._needed(query_idx)
            ]
            for annulus in np.unique(next_annulus[query_idx]):
                annulus_slice = slice(
                    starts[annulus], starts[annulus] + _ANNULUS_VECTORS
                )
                self._score(
                    query_idx[next_annulus[query_idx] == annulus], shard, annulus_slice
                )

    def _needed(self, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(self._floors[query_idx], self.scores[query_idx, -1])

    def _score(self, query_idx: np.ndarray, shard: Run, annulus_slice: slice) -> None:
        is_exact_in_floats = self.queries.squares.max() * shard.squares.max() < 2.0**104
        dtype = np.float64 if is_exact_in_floats else np.int64
        query_vectors = self.queries.vectors[query_idx]
        candidate_vectors = shard.vectors[annulus_slice]
        scores = (
            query_vectors.astype(dtype) @ candidate_vectors.astype(dtype).T
        ).astype(np.int64)
        self.scored_pairs += scores.size
        ids = shard.ids[annulus_slice]
        k = self.scores.shape[1]
        scores[self.queries.ids[query_idx, None] == ids] = NO_SCORE

        beats_kth = (scores > self.scores[query_idx, -1:]) | (
            ids < self.ids[query_idx, -1:]
        )
        row, column = np.nonzero(
            (scores >= self._needed(query_idx)[:, None]) & beats_kth
        )
        updated_idx = np.unique(query_idx[row])
        merged_queries = np.concatenate((np.repeat(updated_idx, k), query_idx[row]))
        merged_scores = np.concatenate(
            (self.scores[updated_idx].ravel(), scores[row, column])
        )
        merged_ids = np.concatenate((self.ids[updated_idx].ravel(), ids[column]))
        order = np.lexsort((merged_ids, ~merged_scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )


def compute_distance_bounds(
    queries: Run, min_scores: np.ndarray, pivots: np.ndarray, max_sq_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max pivot distance that can reach the minimum score, per query and pivot.

    ``max_sq_norms`` is the largest squared norm among each pivot's vectors. The bounds follow from
    ``2 * score = |q|^2 + |v|^2 - |q - v|^2`` and the triangle inequality: ``|q - v|`` is at least
    the difference between the two vectors' distances to the pivot.
    """
    sq_radius = (
        _padded_squared_norms(queries, max_sq_norms, pivots) - 2.0 * min_scores[:, None]
    )
    radius = np.where(sq_radius >= 0, np.sqrt(np.abs(sq_radius)), -np.inf)
    pivot_dists = distances(queries.vectors, pivots)
    return pivot_dists - radius, pivot_dists + radius


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Return up to ``max_pivots`` centroids from a few k-means iterations on a shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:max_pivots].astype(float)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    sq_dists = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(sq_dists.clip(min=0))


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncated components would only be multiplied by zeros, so they do not affect scores.
    """
    values, offsets = item_view(vectors)
    row = parent_indices(np.diff(offsets))
    column = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    in_bounds = column < dimensions
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _padded_squared_norms(
    queries: Run, max_sq_norms: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    return (1 + _TOLERANCE) * (
        queries.squares[:, None] + max_sq_norms
    ) + _TOLERANCE * _squared_norms(pivots)
