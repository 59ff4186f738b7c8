"""Vectorized Viterbi segmentation of words into subword pieces.

Words of equal length are processed as a batch, one character per step. At each step, the rolling
hashes of the substrings ending there are looked up in the sorted piece hashes, and the
highest-scoring match is stored as a backpointer.

Under a unigram model, a path's score is the sum of its piece scores. BPE scores are merge
priorities instead, and summing them would give different ids from those the model was trained on.
However, a path is the BPE encoding if and only if every adjacent pair encodes to itself (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023), so all other transitions score -inf.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from feedgate.llm.piece_model import NORMAL, UNKNOWN, SentencePieceModel

NO_PIECE = -1
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_SEED = 1
_WORDS_PER_BATCH = 8_192
_MEMO_BITS = 20
# Subtracted from the lowest piece score to score unknown characters in a unigram model.
_UNKNOWN_PENALTY = 10


class Segmenter:
    def __init__(self, model: SentencePieceModel):
        vocab = model.ids_of(NORMAL)
        self.unknown = model.kinds.index(UNKNOWN)
        self._table = _PieceTable(model)
        self._longest = max(map(len, vocab))
        self._merges = _MergeTable(model, self._table) if model.is_bpe else None
        self._scores = np.append(model.scores, -np.inf)
        self._scores[self.unknown] = (
            self._scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point, or ``NO_PIECE`` if none does."""
        piece_ids = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            for i in range(0, len(starts), _WORDS_PER_BATCH):
                positions = (
                    starts[i : i + _WORDS_PER_BATCH] + np.arange(length)[:, None]
                )
                piece_ids[positions] = self._trace(
                    *self._advance(code_points[positions])
                )
        return piece_ids

    def _advance(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass.

        Return the best path's last piece and its start position, indexed by end position and word.
        """
        length, num_words = code_points.shape
        best_scores = np.zeros((length + 1, num_words))
        word_idx = np.arange(num_words)
        last_pieces = np.full((length + 1, num_words), self.unknown, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        seeds = np.full((1, num_words), _HASH_SEED, np.uint64)
        hashes = np.zeros((0, num_words), np.uint64)
        for end, code_point in enumerate(code_points, start=1):
            hashes = (
                np.concatenate((hashes, seeds))[-self._longest :] * _HASH_BASE
                + code_point
            )
            pieces = self._table.find(hashes)
            min_start = end - len(hashes)
            pieces[-1, pieces[-1] == NO_PIECE] = self.unknown
            path_scores = best_scores[min_start:end] + self._scores[pieces]
            if self._merges:
                is_match = pieces != NO_PIECE
                is_valid_pair = self._merges.leave_apart(
                    last_pieces[min_start:end][is_match], pieces[is_match]
                )
                path_scores[is_match] = np.where(is_valid_pair, 0, -np.inf)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_pieces[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointers[end] = min_start + best_idx
        return last_pieces, backpointers

    @staticmethod
    def _trace(last_pieces: np.ndarray, backpointers: np.ndarray) -> np.ndarray:
        piece_ids = np.full_like(last_pieces, NO_PIECE)
        word_idx = np.arange(last_pieces.shape[1])
        ends = np.full(last_pieces.shape[1], len(last_pieces) - 1)
        while word_idx.size:
            piece_ids[ends, word_idx] = last_pieces[ends, word_idx]
            ends = backpointers[ends, word_idx]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return piece_ids[1:]


class _PieceTable:
    """The 64-bit polynomial hashes of a model's ``NORMAL`` pieces, sorted for binary search."""

    def __init__(self, model: SentencePieceModel):
        ids = np.array(list(model.ids_of(NORMAL).values()), np.int32)
        self._hashes = np.array([_hash(text) for text in model.texts], np.uint64)
        self._shifts = np.array(
            [pow(_HASH_BASE, len(text), 1 << 64) for text in model.texts], np.uint64
        )
        self._ids = ids[np.argsort(self._hashes[ids])]
        self._keys = self._hashes[self._ids]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[positions] == hashes, self._ids[positions], NO_PIECE)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair, or ``NO_PIECE``."""
        unseeded = self._hashes[left] - np.uint64(_HASH_SEED)
        return self.find(unseeded * self._shifts[right] + self._hashes[right])


class _MergeTable:
    """Each piece's standalone BPE merge sequence: priority and first and last symbols per step."""

    def __init__(self, model: SentencePieceModel, table: _PieceTable):
        vocab = model.ids_of(NORMAL)
        shape = len(model.texts), max(map(len, vocab))
        self._table = table
        self._scores = np.append(model.scores, -np.inf)
        self._priority = np.full(shape, -np.inf)
        self._first = np.full(shape, model.kinds.index(UNKNOWN), np.int32)
        self._last = self._first.copy()
        self._memo = np.full(1 << _MEMO_BITS, -2)
        scores = {text: model.scores[piece_id] for text, piece_id in vocab.items()}
        for text, piece_id in vocab.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = vocab[symbols[0]]
                self._last[piece_id, step] = vocab[symbols[-1]]
                priorities = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if max(priorities, default=-np.inf) == -np.inf:
                    break
                merge_idx = priorities.index(max(priorities))
                self._priority[piece_id, step] = priorities[merge_idx]
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
        self._is_reachable = (self._first == np.arange(len(model.texts))[:, None]).any(
            axis=1
        )

    def leave_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes back to the same two pieces."""
        pairs = left.astype(np.int64) << 31 | right
        slots = pairs.view(np.uint64) * np.uint64(_HASH_BASE) >> np.uint64(
            64 - _MEMO_BITS
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if misses.size:
            entries[misses] = pairs[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order; return True where none crosses their boundary."""
        is_valid_pair = self._is_reachable[right]
        pending = np.flatnonzero(is_valid_pair)
        left_step, right_step = np.zeros((2, len(left)), int)
        while pending.size:
            left_idx = left[pending], left_step[pending]
            right_idx = right[pending], right_step[pending]
            boundary_score = self._scores[
                self._table.joined(self._last[left_idx], self._first[right_idx])
            ]
            left_score = self._priority[left_idx]
            right_score = self._priority[right_idx]
            is_valid_pair[pending] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                is_valid_pair[pending] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_valid_pair


def _hash(text: str) -> int:
    value = _HASH_SEED
    for character in text:
        value = (value * _HASH_BASE + ord(character)) % (1 << 64)
    return value
