"""Vectorized whitespace tokenization and word hashing on UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedgate.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split texts into words on ASCII whitespace. A null text has no words."""
        data, byte_offsets = byte_view(texts)
        in_word = np.concatenate(([False], ~is_whitespace(data), [False]))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        windows = self._octets()
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(lengths > 8)
        if long_words.size:
            tail_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, tail_counts)
            tail_offsets = 8 * concat_ranges(1, tail_counts)
            tails = windows[self.starts[word_idx] + tail_offsets]
            tails &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - tail_offsets, 8)]
            tails = mix64(tails + tail_offsets.astype(np.uint64) * _HASH_MULTIPLIER)
            hashes[long_words] += np.add.reduceat(
                tails, lengths_to_offsets(tail_counts)[:-1]
            )
        return hashes

    def beginnings(self) -> np.ndarray:
        """Return each word's zero-padded 8-byte prefix as a little-endian integer."""
        return (
            self._octets()[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, 8)]
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are only comparable within these texts."""
        words_and_gaps = to_binary_array(
            self.data, np.column_stack((self.starts, self.ends)).ravel()
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy()

    def _octets(self) -> np.ndarray:
        """Return the 8-byte sliding window starting at each byte offset."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each window of ``window_size`` consecutive hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
