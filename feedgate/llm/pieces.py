"""Encode text to SentencePiece ids and decode ids back to text."""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedgate.llm.frames import text_or_empty, with_struct_fields
from feedgate.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    SentencePieceModel,
)
from feedgate.llm.ragged import (
    lengths_to_offsets,
    byte_view,
    item_view,
    to_list_array,
    to_struct_array,
)
from feedgate.llm.tasks import map_values
from feedgate.llm.tokenizing import ENCODING_BYTES, WordCache
from feedgate.llm.viterbi import NO_PIECE, Segmenter

_ENCODED_SCHEMA = "struct<ids: array<int>, n_tokens: long, is_lossless: boolean>"
# The text SentencePiece emits when decoding an unknown piece.
_UNKNOWN_SURFACE = " ⁇ "


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode ``text`` without truncation, adding ``ids``, ``n_tokens`` and ``is_lossless``.

    ``is_lossless`` is true if the ids decode to the original text, which the model's normalisation
    may prevent. A null or empty text has no ids. Rows are processed independently, so duplicates
    are preserved and empty input returns no rows. Existing columns with these three names are
    overwritten; all others are preserved.
    """
    encode = partial(_encode_and_check, _broadcast_model(documents, model_file))
    encoded = map_values(encode, _ENCODED_SCHEMA, text_or_empty(), size=ENCODING_BYTES)
    return with_struct_fields(documents, encoded)


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting it if present.

    Null arrays, empty arrays and control ids decode to an empty string. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode = partial(_decode, _broadcast_model(df, model_file))
    decoded = map_values(decode, "binary", F.col("ids").cast("array<long>"))
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


class SentencePieceCodec:
    """Encoder and decoder that matches the ``sentencepiece`` library, using only its normaliser."""

    def __init__(self, content: bytes):
        model = SentencePieceModel.parse(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._adds_space = self._normalize("a").startswith(SPACE_MARKER)
        trims_space = self._normalize(" a") == self._normalize("a")
        self._segmenter = Segmenter(model)
        self._cache = WordCache(self._encode_words)
        self._byte_ids = np.array(
            [id_ for _, id_ in sorted(model.ids_of(BYTE).items())], np.int32
        )
        self._surfaces = pa.array(
            map(_get_surface_bytes, model.texts, model.kinds), pa.binary()
        )
        self._opens_word = np.array([text.startswith(" ") for text in model.texts])
        is_trimmed = (np.array(model.texts, object) == " ") & trims_space
        self._can_lead = (np.array(model.kinds) != CONTROL) & ~is_trimmed

        # Split words between characters whose bytes are never adjacent in any piece.
        self._is_joined = np.zeros((256, 256), bool)
        self._is_joined[:, 0x80:0xC0] = True
        data, offsets = byte_view(pa.array(list(model.ids_of(NORMAL))))
        interior_indices = np.setdiff1d(np.arange(len(data)), offsets)
        self._is_joined[data[interior_indices - 1], data[interior_indices]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = (self._normalize(text or "") for text in texts.to_pylist())
        data, offsets = byte_view(
            pa.array([text.replace(SPACE_MARKER, " ") for text in normalized])
        )
        is_joined = self._is_joined.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids, offsets = self._cache.encode(data, offsets, ~is_joined)
        if not self._byte_ids.size:
            # Without byte fallback, consecutive unknown characters collapse into a single id.
            keep_mask = np.append(ids != self._segmenter.unknown, True)
            keep_mask[1:] |= keep_mask[:-1].copy()
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask[:-1])[offsets]
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, row_offsets = item_view(id_lists)
        is_in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(is_in_vocab, ids, self._segmenter.unknown).astype(np.int32)
        data, byte_offsets = byte_view(self._surfaces.take(ids))
        texts = []
        for start, stop in pairwise(row_offsets.tolist()):
            while start < stop and not self._can_lead[ids[start]]:
                start += 1
            has_dummy_prefix = (
                start < stop and self._adds_space and self._opens_word[ids[start]]
            )
            texts.append(
                data[
                    byte_offsets[start] + has_dummy_prefix : byte_offsets[stop]
                ].tobytes()
            )
        return pa.array(texts, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = byte_view(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_char_start = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        ending_piece_ids = self._segmenter.segment(code_points, char_offsets[offsets])[
            char_offsets[1:] - 1
        ]
        ids = np.where(is_char_start, ending_piece_ids, NO_PIECE)
        if self._byte_ids.size:
            ids = np.where(
                ending_piece_ids == self._segmenter.unknown, self._byte_ids[data], ids
            )
        return to_list_array(
            ids[ids != NO_PIECE], lengths_to_offsets(ids != NO_PIECE)[offsets]
        )


def _get_surface_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}.get(kind, text).encode()


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> SentencePieceCodec:
    """Return a codec cached per Python worker, so tasks reuse its lookup tables and word cache."""
    return SentencePieceCodec(content)


def _encode_and_check(model: Broadcast, texts: pa.Array) -> pa.Array:
    codec = _get_codec(model.value)
    ids = codec.encode(texts)
    is_lossless = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
    return to_struct_array(
        ids=ids, n_tokens=ids.value_lengths().cast(pa.int64()), is_lossless=is_lossless
    )


def _decode(model: Broadcast, ids: pa.Array) -> pa.Array:
    return _get_codec(model.value).decode(ids)
