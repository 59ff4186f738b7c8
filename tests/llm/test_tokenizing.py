from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from feedgate.llm.queries import get_tokenizer_path
from feedgate.llm.ragged import byte_view
from feedgate.llm.tokenizing import WordCache, WordEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_TEXT_STRATEGY = st.text("ab Zs'.,!1\n\t\r\x0b\x1c\x85\xa0 ᠎   　é́Σ漢")


@cache
def library(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_reference_token_ids(name, texts):
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@cache
def encoder(name):
    return WordEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))


def get_actual_token_ids(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_texts_match_reference_tokenizer(name):
    assert get_actual_token_ids(name, EDGE_CASE_TEXTS) == get_reference_token_ids(
        name, EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
def test_word_splitting_preserves_token_ids(name, texts):
    assert get_actual_token_ids(name, texts) == get_reference_token_ids(name, texts)


def test_rejects_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(tokenizer.to_str())


@pytest.mark.parametrize(("capacity", "encoded"), [(1_000, 2), (0, 4)])
def test_full_cache_reencodes_words_without_changing_output(capacity, encoded):
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    word_cache, (data, offsets) = WordCache(encode_as_lengths, capacity), byte_view(
        pa.array([" a bb a"])
    )
    for _ in range(2):
        assert np.array_equal(
            word_cache.encode(data, offsets, data[1:] == ord(" "))[0], [2, 3, 2]
        )
    assert len(cache_misses) == encoded
