"""Tests for the built-in corpus jobs, run against the sample tables."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from feedgate.llm import queries, queries_sql
from tests.llm.test_packing import get_contiguous_sequence_lengths
from tests.llm.test_tokenizing import get_reference_token_ids


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


def read_column_by_id(data_dir, table_name, id_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(id_col)
    return dict(zip(table[id_col].to_pylist(), table[value_col].to_pylist()))


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["repeat_free_documents", "nearest_embeddings", "document_groups"]
)
def test_job_matches_reference_sql(spark, folder, name):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    expected = conn.sql(getattr(queries_sql, name.upper()))
    actual_df = getattr(queries, name)(spark, folder)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_page_texts_extracts_article_content(spark, folder):
    def extract_article(page):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_column_by_id(folder, "pages", "page_id", "html")
    actual_df = queries.page_texts(spark, folder).select("page_id", "text")
    assert dict(actual_df.collect()) == {
        page_id: extract_article(page) for page_id, page in pages.items()
    }


def test_document_pieces_match_sentencepiece(spark, folder):
    model = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path("piece_bpe_32k.model")
    )
    texts = read_column_by_id(folder, "documents", "doc_id", "text")
    actual_df = (
        queries.document_pieces(spark, folder)
        .filter("is_lossless")
        .select("doc_id", "ids")
    )
    assert dict(actual_df.collect()) == {
        doc_id: model.encode(text) for doc_id, text in texts.items()
    }


def test_stored_tokens_match_reference_tokenizer(spark, folder):
    texts = read_column_by_id(folder, "documents", "doc_id", "text")
    expected = []
    start = 0
    for doc_id, ids in zip(
        texts, get_reference_token_ids("byte_bpe_50k.json", texts.values())
    ):
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 0])))
        start += len(ids) + 1
    assert (
        sorted(map(tuple, queries.stored_tokens(spark, folder).collect())) == expected
    )


def test_packed_documents_preserve_all_tokens_with_little_padding(spark, folder):
    texts = read_column_by_id(folder, "documents", "doc_id", "text")
    tokens_by_doc = dict(
        zip(
            texts,
            (
                [*ids, 1]
                for ids in get_reference_token_ids("word_bpe_49k.json", texts.values())
            ),
        )
    )
    chunks = queries.packed_documents(spark, folder).collect()
    assert all(
        c.ids_crc32 == checksum(tokens_by_doc[c.doc_id][c.start :][: c.length])
        for c in chunks
    )
    sequence_lengths = get_contiguous_sequence_lengths(
        (c.sequence_id, c.offset, c.length) for c in chunks
    )
    assert max(sequence_lengths) <= 2048
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(sequence_lengths)
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_toxicity_predictions_agree_with_labels(spark, folder):
    labels = read_column_by_id(folder, "labels", "doc_id", "toxic")
    predictions = dict(
        queries.document_toxicity(spark, folder).select("doc_id", "toxic").collect()
    )
    assert (
        np.mean([predictions[doc_id] == label for doc_id, label in labels.items()])
        > 0.97
    )
