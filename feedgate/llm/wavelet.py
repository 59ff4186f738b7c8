"""A wavelet matrix (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015) of token ids.

Each bit plane holds one bit of every token. Between planes the tokens are stably partitioned, zeros
first, so rank maps a position to the next plane and select maps it back. Tokens are
dictionary-encoded by descending frequency, which needs fewer planes and leaves the upper ones
sparse and easy to compress.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Index in chunks to keep the 64-bit positions in the CPU cache.
_CHUNK_TOKENS = 1 << 15
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the popcount before each block and after the last."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def build(cls, bits: np.ndarray) -> BitPlane:
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        cumulative_ones = np.bitwise_count(blocks).sum(axis=1, dtype=np.int64).cumsum()
        return cls(blocks, np.concatenate(([0], cumulative_ones)).astype("<u4"))

    @property
    def ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, count: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=count, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        packed = self.blocks.reshape(-1).view(np.uint8)
        return (packed[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        popcounts = np.bitwise_count(
            self.blocks[block_idx] & _LOW_BIT_MASKS[mask_widths]
        )
        return self.ones_before[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        remaining = ranks - block_ranks[block_idx]
        popcounts = np.bitwise_count(words)
        is_skipped = popcounts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        remaining -= (popcounts * is_skipped).sum(axis=1, dtype=np.int64)
        word_idx = is_skipped.sum(axis=1)
        word = words[np.arange(len(ranks)), word_idx]
        bit_offset = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return _BLOCK_BITS * block_idx + 64 * word_idx + bit_offset


@dataclass(frozen=True)
class WaveletMatrix:
    """``size`` tokens stored as bit planes of their ``alphabet`` indices, highest bit first."""

    size: int
    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        vocab_size = int(ids.max()) + 1
        frequencies = sum(
            np.bincount(ids[chunk], minlength=vocab_size)
            for chunk in _chunk_slices(len(ids))
        )
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        id_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = _apply_lookup(ids, id_to_code), []
        for level in reversed(range(_count_levels(alphabet))):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane.build(bits))
            codes = np.concatenate(
                [
                    codes[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(len(ids), alphabet.astype("<u4"), tuple(planes))

    @classmethod
    def from_bytes(
        cls, size: int, alphabet: bytes, planes: bytes, ranks: bytes
    ) -> WaveletMatrix:
        tokens = np.frombuffer(alphabet, "<u4")
        blocks = np.frombuffer(planes, "<u8").reshape(
            _count_levels(tokens), -1, _BLOCK_WORDS
        )
        ones_before = np.frombuffer(ranks, "<u4").reshape(_count_levels(tokens), -1)
        return cls(size, tokens, tuple(map(BitPlane, blocks, ones_before)))

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize to the keyword arguments of :meth:`from_bytes`, excluding ``size``."""
        return {
            "alphabet": self.alphabet.tobytes(),
            "planes": b"".join(plane.blocks.tobytes() for plane in self.planes),
            "ranks": b"".join(plane.ones_before.tobytes() for plane in self.planes),
        }

    def decode(self) -> np.ndarray:
        """Decode all token ids in order by inverting the stable partitions, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            codes[self.size - plane.ones :] |= 1 << level
            restored = np.empty_like(codes)
            for chunk, indices in _stable_partition_indices(plane.bits(self.size)):
                restored[chunk][indices], codes = (
                    codes[: len(indices)],
                    codes[len(indices) :],
                )
            codes = restored
        return _apply_lookup(codes, self.alphabet)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._down(plane, bits, positions)
        return self.alphabet[codes]

    def count(self, token_ids: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given token id."""
        start, stop = self._runs(token_ids)
        return stop - start

    def occurrences(self, token_id: int, offset: int, limit: int) -> np.ndarray:
        """Return up to ``limit`` ascending positions of a token, skipping the first ``offset``."""
        (start,), (stop,) = self._runs(np.array([token_id]))
        positions = np.arange(start + offset, min(stop, start + offset + limit))
        for plane in reversed(self.planes if positions.size else ()):
            num_zeros = self.size - plane.ones
            bit = positions[0] >= num_zeros
            positions = plane.select(bit, positions - num_zeros * bit)
        return positions

    def _runs(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the contiguous range each token id occupies after the last plane's partition."""
        order = np.argsort(self.alphabet)
        codes = order[np.searchsorted(self.alphabet[order], token_ids) % len(order)]
        start = np.zeros_like(codes)
        stop = self.size * (self.alphabet[codes] == token_ids)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = (codes >> level & 1).astype(bool)
            start = self._down(plane, bits, start)
            stop = self._down(plane, bits, stop)
        return start, stop

    def _down(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.size - plane.ones + ones_before, positions - ones_before
        )


def _chunk_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_TOKENS) for start in range(0, size, _CHUNK_TOKENS)
    ]


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunk slices and chunk-local indices that stably partition ``bits``, zeros first."""
    for mask in (~bits, bits):
        for chunk in _chunk_slices(len(bits)):
            yield chunk, mask[chunk].nonzero()[0]


def _apply_lookup(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [table.take(values[chunk]) for chunk in _chunk_slices(len(values))]
    )


def _count_levels(alphabet: np.ndarray) -> int:
    return max(1, (len(alphabet) - 1).bit_length())
