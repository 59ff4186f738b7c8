import random
from collections import Counter

import numpy as np
import pytest

from feedgate.llm.queries import get_tokenizer_path
from feedgate.llm.token_store import TokenStore
from feedgate.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import get_reference_token_ids

TOKENIZER = "byte_bpe_50k.json"


def write(rows, store_dir, **options):
    return TokenStore.write(
        rows, str(store_dir), get_tokenizer_path(TOKENIZER), end_id=0, **options
    )


@pytest.mark.parametrize(
    ("size", "symbols"),
    [
        (1, 1),
        (511, 2),
        (512, 3),
        (513, 5),
        (4_096, 256),
        (9_000, 257),
        (300_000, 100_000),
    ],
)
def test_wavelet_matrix_queries_match_plain_array(size, symbols):
    ids = (3 * np.random.default_rng(size).integers(symbols, size=size)).astype(
        np.uint32
    )
    matrix = WaveletMatrix.from_bytes(size, **WaveletMatrix.build(ids).to_bytes())
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(0, size, 7)), ids[::7])
    query_tokens = np.array([-1, 1, ids[0], ids[-1], ids.max(), 10**9])
    assert matrix.count(query_tokens).tolist() == [
        (ids == token).sum() for token in query_tokens
    ]
    for token in query_tokens:
        positions = np.flatnonzero(ids == token)
        assert np.array_equal(matrix.occurrences(token, 0, size), positions)
        assert np.array_equal(matrix.occurrences(token, 1, 2), positions[1:3])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Return a multi-shard store, its path and expected (position, token, doc_id, offset) rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(200)),
    ]
    rows = [(i**3 - 500, text) for i, text in enumerate(texts)]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    store_dir = tmp_path_factory.mktemp("store")
    tokens = [
        (token, doc_id, offset)
        for (doc_id, _), ids in zip(rows, get_reference_token_ids(TOKENIZER, texts))
        for offset, token in enumerate([*ids, 0])
    ]
    write(make_documents_df(spark, shuffled_rows), store_dir, shard_tokens=5_000)
    stream = [(position, *token) for position, token in enumerate(tokens)]
    return TokenStore(spark, str(store_dir)), store_dir, stream


def test_documents_round_trip_in_doc_id_order(written):
    store, store_dir, stream = written
    restored = [
        (row.start + offset, token, row.doc_id, offset)
        for row in sorted(store.documents().collect())
        for offset, token in enumerate(
            np.frombuffer(row.ids, "<u4", row.n_tokens).tolist()
        )
    ]
    assert restored == stream
    shard_files = list(store_dir.glob("shards/*.parquet"))
    assert len(shard_files) > 5 and sum(
        file.stat().st_size for file in shard_files
    ) < 3 * len(stream)


def test_random_access_counts_and_occurrence_lookup(written):
    store, _, stream = written
    positions = [0, 4_999, 70_000, len(stream) - 1]
    actual = store.tokens_at([-1, *positions, len(stream)]).collect()
    assert sorted(map(tuple, actual)) == [stream[position] for position in positions]
    counts = Counter(token for _, token, _, _ in stream)
    top_counts = dict(counts.most_common(3))
    assert dict(store.counts([*top_counts, 50_256]).collect()) == top_counts
    assert sorted(map(tuple, store.occurrences(0).collect())) == [
        t for t in stream if t[1] == 0
    ]


def test_start_offsets_are_cumulative_across_write_tasks(spark, settings, tmp_path):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write(
            make_documents_df(spark, [(-i, "a b") for i in range(100)]), tmp_path
        )
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 1
    assert [row.start for row in sorted(store.documents().collect())] == list(
        range(0, 300, 3)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(2, "b c"), (2, "a"), (2, "a"), (None, "lost"), (1, None)]
    )
    store = write(with_conflicting_columns(docs_df, "part", "start"), tmp_path)
    actual = sorted(row[:3] for row in store.documents().collect())
    assert actual == [(1, 0, 1), (2, 1, 2), (2, 3, 2), (2, 5, 3)]


def test_empty_input(spark, tmp_path):
    store = write(make_documents_df(spark, []), tmp_path)
    assert store.documents().collect() == store.counts([0]).collect() == []
