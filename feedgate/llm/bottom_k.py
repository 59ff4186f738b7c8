"""Shingle sets, bottom-k sketches and near-duplicate matching within a block of documents.

A bottom-k sketch (Broder, "On the resemblance and containment of documents", 1997) is the ``k``
smallest values of a set under one hash function. The ``k`` smallest values across two sketches are
a random sample of the union, and the fraction present in both estimates the Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgate.llm.ragged import lengths_to_offsets, concat_ranges
from feedgate.llm.words import WordSpans, rolling_hashes

_MISSING_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets reach ``percent`` Jaccard similarity.

    Sketch filtering may drop a pair right at the threshold with probability ``miss_rate``, and more
    similar pairs far less often. Sketches only prune candidates and never confirm a match.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-8

    @cached_property
    def min_shared(self) -> int:
        """The minimum overlap of a matching pair in a full union sketch, up to ``miss_rate``."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(1, sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    def needed_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the required sketch overlap for each size. A short sketch holds its entire set."""
        return np.minimum(self.min_shared, -(-self.percent * sizes // 100))

    @property
    def max_oddness(self) -> float:
        """The upper bound on the summed *oddness* of two matching sets, with a rounding margin.

        Oddness is the ratio of shingles unique to a set to those shared with any other set. Unique
        shingles are never in an intersection, and the shared count bounds the intersection size.
        """
        return (100 - self.percent) / self.percent + 1e-9

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, ignoring ASCII case."""
        words = WordSpans.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words).view(np.int64)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start > self.shingle_words:
                doc_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(
                    doc_shingles[
                        np.concatenate(([True], doc_shingles[1:] != doc_shingles[:-1]))
                    ]
                )
            else:
                sets.append(
                    rolling_hashes(hashes[start:stop], stop - start).view(np.int64)
                )
        return sets


class ShingleBlock:
    """A block of non-empty shingle sets, with an inverted index over their sketch values."""

    def __init__(self, sets: Sequence[np.ndarray], config: SimilarityConfig):
        self._sets, self._resemblance = sets, config
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        self._sketches = np.full((len(sets), config.sketch_size), _MISSING_HASH)
        for sketch, shingle_set in zip(self._sketches, sets):
            sketch[: len(shingle_set)] = shingle_set[: len(sketch)]
        order = np.argsort(self._sketches, axis=None)
        self._values = self._sketches.take(order)
        self._holders = order // config.sketch_size
        shingles = np.concatenate(sets)
        _, inverse, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        num_unique = np.add.reduceat(
            doc_freqs[inverse] == 1,
            lengths_to_offsets(self._sizes)[:-1],
            dtype=np.int64,
        )
        self._oddness = num_unique / np.maximum(self._sizes - num_unique, 1)

    def merge(
        self, labels: np.ndarray, is_probe: np.ndarray, is_target: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of each matching probe-target pair, keeping the smallest label.

        Pairs already in the same cluster are skipped, so a group of near-duplicates costs about
        one comparison per member.
        """
        labels = labels.copy()
        is_pending = is_target.copy()
        for probe in np.flatnonzero(is_probe):
            is_pending[probe] = False
            can_match = (
                self._oddness + self._oddness[probe] <= self._resemblance.max_oddness
            )
            is_eligible = is_pending & can_match & (labels != labels[probe])
            if not is_eligible.any():
                continue
            candidates = self._overlapping(probe, is_eligible)
            batch_size = 1
            while candidates.size:
                matches = self._verified(
                    probe, self._estimated(probe, candidates[:batch_size])
                )
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                if matches.size:
                    merged_labels = np.append(labels[matches], labels[probe])
                    labels[np.isin(labels, merged_labels)] = merged_labels.min()
                    candidates = candidates[labels[candidates] != labels[probe]]
        return labels

    def _overlapping(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return candidates that pass the size and sketch overlap filters, by descending overlap."""
        size = self._sizes[probe]
        percent = self._resemblance.percent
        sketch = self._sketches[probe, :size]
        starts, stops = (
            np.searchsorted(self._values, sketch, side) for side in ("left", "right")
        )
        overlap = np.bincount(
            self._holders[concat_ranges(starts, stops - starts)],
            minlength=len(is_eligible),
        )
        max_sizes = np.maximum(self._sizes, size)
        size_ok = 100 * np.minimum(self._sizes, size) >= percent * max_sizes
        candidates = np.flatnonzero(
            is_eligible & size_ok & (overlap >= self._resemblance.needed_of(max_sizes))
        )
        return candidates[np.argsort(-overlap[candidates], kind="stable")]

    def _estimated(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that overlap the probe enough within the sketch of their union."""
        sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                (sketches, np.broadcast_to(self._sketches[probe], sketches.shape))
            )
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        is_sampled = ((~is_duplicate).cumsum(axis=1) <= sketches.shape[1]) & (
            merged != _MISSING_HASH
        )
        overlap = (is_sampled & is_duplicate).sum(axis=1)
        return candidates[
            overlap >= self._resemblance.needed_of(is_sampled.sum(axis=1) - overlap)
        ]

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to the probe meets the threshold."""
        if not candidates.size:
            return candidates
        probe_set = self._sets[probe]
        shingles = np.concatenate([self._sets[idx] for idx in candidates])
        is_common = (
            probe_set.take(np.searchsorted(probe_set, shingles), mode="clip")
            == shingles
        )
        intersection = np.add.reduceat(
            is_common, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union = len(probe_set) + self._sizes[candidates] - intersection
        return candidates[100 * intersection >= self._resemblance.percent * union]
