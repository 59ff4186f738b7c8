"""Parse the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _MODEL_TYPE = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """Piece texts, scores and kinds, indexed by id. Space markers are replaced with plain spaces."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> SentencePieceModel:
        fields = list(_fields(model_proto))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        model_type = dict(_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        kinds = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
        if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "expected a unigram or BPE model without user-defined pieces"
            )
        return cls(
            tuple(piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces),
            tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds,
            model_type == _BPE,
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            text: id_ for id_, text in enumerate(self.texts) if self.kinds[id_] == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, position = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    stop = start + 1
    while message[stop - 1] & 0x80:
        stop += 1
    return (
        sum((byte & 0x7F) << 7 * idx for idx, byte in enumerate(message[start:stop])),
        stop,
    )
