import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedgate.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from feedgate.llm.queries import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

MODEL = "piece_bpe_32k.model"


def make_unigram_model():
    """Serialize a synthetic model of character n-grams with random scores and no byte pieces."""
    rng = random.Random(0)
    ngrams = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("abé", repeat=length)
    ]
    pieces = [
        ("<unk>", 2),
        ("▁", 1),
        *((prefix + ngram, 1) for ngram in ngrams for prefix in ("", "▁")),
    ]
    model_proto = b""
    for text, kind in pieces:
        text_bytes = text.encode()
        score = struct.pack("<f", -rng.randrange(1, 4_000) / 256)
        piece_proto = (
            bytes([0x0A, len(text_bytes)])
            + text_bytes
            + b"\x15"
            + score
            + bytes([0x18, kind])
        )
        model_proto += bytes([0x0A, len(piece_proto)]) + piece_proto
    return model_proto


@cache
def ours_and_theirs(kind):
    model_proto = (
        make_unigram_model()
        if kind == "unigram"
        else Path(get_tokenizer_path(MODEL)).read_bytes()
    )
    return SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_matches_reference(kind, texts):
    codec, reference = ours_and_theirs(kind)
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference.encode(text or "") for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids).encode() for ids in encoded.to_pylist()
    ]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("abé tn=-.▁\n漢🦩", max_size=60), min_size=1))
def test_matches_sentencepiece_on_arbitrary_text(kind, texts):
    assert_matches_reference(kind, texts)


def test_matches_sentencepiece_on_random_pieces_and_repeated_characters():
    rng, (_, reference) = random.Random(0), ours_and_theirs("bpe")
    texts = [
        reference.decode([rng.randrange(259, 32_000) for _ in range(4)])
        for _ in range(20_000)
    ]
    repeated_char_texts = [
        f"{char * count}x" for char in " -=*a0" for count in range(70)
    ]
    assert_matches_reference("bpe", texts + repeated_char_texts)


def test_edge_case_rows_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "twice",
        "twice",
        "the ▁ mark",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "ids", "values"
    )
    encoded_df = encode_pieces(df, get_tokenizer_path(MODEL))
    encoded_rows, (_, reference) = encoded_df.collect(), ours_and_theirs("bpe")
    assert [row.ids for row in encoded_rows] == [
        reference.encode(text or "") for text in texts
    ]
    assert all(
        row.n_tokens == len(row.ids) and row["values"] == "mine" for row in encoded_rows
    )
    assert [row.text for row in encoded_rows if not row.is_lossless] == ["the ▁ mark"]
    decoded_rows = decode_pieces(encoded_df, get_tokenizer_path(MODEL)).collect()
    assert [row.text for row in decoded_rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert encode_pieces(df.limit(0), get_tokenizer_path(MODEL)).collect() == []


def test_decodes_null_special_and_invalid_ids(spark):
    word_ids = ours_and_theirs("bpe")[1].encode("word")
    id_lists = [None, [], [1, *word_ids, 2], [None], [-1], [10**10], [3 + 0xFF]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<long>"
    ).coalesce(1)
    texts = [row.text for row in decode_pieces(df, get_tokenizer_path(MODEL)).collect()]
    assert texts == ["", "", "word", " ⁇ ", " ⁇ ", " ⁇ ", "�"]
