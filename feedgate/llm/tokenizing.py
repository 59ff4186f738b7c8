"""Text tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedgate.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    item_view,
    to_list_array,
)
from feedgate.llm.tasks import Batches, iter_slices
from feedgate.llm.words import is_whitespace

# Each lookup scans the whole word cache, so use larger slices than usual to amortize the cost.
ENCODING_BYTES = 6 << 20
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = "One's  two,\n\nthree.\tFour... é, x  5.0  \n<b>ΟΔΟΣ. 漢字 "


class WordCache:
    """A cache of token ids per word, limited to ``capacity`` bytes.

    Entries are never evicted, since frequent words tend to be seen early.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``split_mask[i]`` ends a word after byte ``i``."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = split_mask
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).dictionary_encode()
        ids, word_offsets = item_view(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(starts, offsets)]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        if not misses.size:
            return self._ids.take(cache_idx)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.cast(pa.string()))]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._capacity:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)


class WordEncoder:
    """A caching wrapper for a ``tokenizers`` tokenizer whose tokens never cross word boundaries.

    Special token strings are encoded as plain text, so documents cannot inject special tokens.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            raise ValueError(
                "this tokenizer does not encode the words of a text independently"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = byte_view(texts)
        return self._cache.encode(data, offsets, _find_split_points(data))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


class DocumentTokenizer:
    """A tokenizer whose definition is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )
        self._end = np.array([end_id], "<u4")

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize each ``text``, append the end id and yield (rows, ids, offsets) per slice."""
        for batch in batches:
            encoder = _get_encoder(self._definition.value)
            for row_slice in iter_slices(batch["text"], ENCODING_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                token_arrays = np.split(ids.view("<u4"), offsets[1:-1])
                terminated_ids = np.concatenate(
                    [
                        segment
                        for tokens in token_arrays
                        for segment in (tokens, self._end)
                    ]
                )
                yield batch[row_slice], terminated_ids, offsets + np.arange(
                    len(offsets)
                )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return one shared encoder per Python worker, so its word cache is reused across tasks."""
    return WordEncoder(definition)


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Mark splits before each whitespace run and before a comma or period following a letter."""
    is_space = is_whitespace(data)
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    prev_bytes = data[:-1]
    may_be_space = is_space.copy()
    for byte in (0xC2, 0x80, 0x81, 0x9A, 0xA0):
        may_be_space[1:] |= prev_bytes == byte
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return (is_space[1:] & ~may_be_space[:-1]) | (is_punctuation[1:] & is_letter[:-1])
