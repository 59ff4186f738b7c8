import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedgate.llm.packing import assemble_sequences, pack_documents, plan_slots
from feedgate.llm.queries import get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import get_reference_token_ids

TOKENIZER = "word_bpe_49k.json"


def pack(df, sequence_length):
    return pack_documents(
        df, get_tokenizer_path(TOKENIZER), end_id=1, sequence_length=sequence_length
    )


def get_contiguous_sequence_lengths(placements):
    """Assert (sequence, offset, length) triples are contiguous; return token counts per sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def get_slot_placements(slots):
    return [
        (s.first_sequence + i, s.offset, s.length)
        for s in slots
        for i in range(s.pieces)
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_assigns_each_rank_exactly_once(histogram):
    slots = plan_slots(histogram, 32)
    ranks = sorted((s.length, s.first_rank + i) for s in slots for i in range(s.pieces))
    assert ranks == [
        (length, i) for length, n in sorted(histogram.items()) for i in range(n)
    ]
    assert (
        max(get_contiguous_sequence_lengths(get_slot_placements(slots)), default=0)
        <= 32
    )


def test_fills_shortest_sequence_first():
    assert get_contiguous_sequence_lengths(
        get_slot_placements(plan_slots({8: 1, 6: 1, 2: 1}, 10))
    ) == [8, 8]


def test_short_pieces_of_equal_length_fill_sequences():
    assert get_contiguous_sequence_lengths(
        get_slot_placements(plan_slots({2: 15}, 10))
    ) == [10, 10, 10]


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 2049)}
    assert len(plan_slots(histogram, 2048)) < 100_000


def test_packing_round_trips_documents_with_little_padding(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(i, rng.randrange(40)) for i in range(400)),
    ]
    texts += ["the same length"] * 200
    pieces_df = pack(documents(spark, texts), 64)
    rows = sorted(pieces_df.collect())
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert (row.start, 4 * row.length) == (
            len(tokens_by_doc[row.doc_id]),
            len(row.ids),
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        ids + [1] for ids in get_reference_token_ids(TOKENIZER, texts)
    ]
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)

    token_counts = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(token_counts) == 64 and sum(token_counts) > 0.99 * 64 * len(token_counts)
    sequences = sorted(assemble_sequences(pieces_df, 64, pad_id=7).collect())
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
    for sequence, num_tokens in zip(sequences, token_counts, strict=True):
        assert sum(sequence.lengths) == num_tokens
        assert np.frombuffer(sequence.ids, "<u4")[num_tokens:].tolist() == [7] * (
            64 - num_tokens
        )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "c d"), (2, None)])
    pieces = pack(with_conflicting_columns(df, "length", "rank", "ids"), 10).collect()
    assert Counter((row.doc_id, row.length) for row in pieces) == {
        (1, 3): 2,
        (None, 3): 1,
        (2, 1): 1,
    }
    assert get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    ) == [10]


def test_handles_empty_input(spark):
    assert pack(documents(spark, []), 8).collect() == []
