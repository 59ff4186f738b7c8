"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table.

``data_dir`` contains each table as ``<name>.parquet``. Tokenizer files are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.main_text import extract_main_text
from feedgate.llm.near_duplicates import find_near_duplicate_groups
from feedgate.llm.packing import chunk_documents, pack_chunks
from feedgate.llm.pieces import encode_pieces
from feedgate.llm.repeats import remove_duplicate_substrings
from feedgate.llm.token_store import TokenStore
from feedgate.llm.toxicity import SeverityModel, score_toxicity
from feedgate.llm.vector_search import PivotIndex, quantize
from feedgate.runtime import create_scratch_folder

SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train the toxicity model on the labelled documents, using ``toxic`` as the grade."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return SeverityModel.fit(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected severity and toxicity flag of each document."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_severity_model(spark, data_dir))
    return scored.select("doc_id", "severity", "toxic")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and report whether the round trip is lossless."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(documents, get_tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", "n_tokens", "is_lossless")


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return word counts and a hash of each remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    text_hash = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences, returning chunk positions and checksums."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def pack_with_checksums(documents: DataFrame, with_ids: bool = False) -> DataFrame:
    """Chunk and pack ``documents``, with a checksum and optionally the token ids per chunk."""
    chunks = chunk_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), 1, SEQUENCE_LENGTH
    )
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_chunks(chunks.select(columns + ["ids"] * with_ids), SEQUENCE_LENGTH)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a scratch token store and read back their offsets and checksums."""
    documents = read_table(spark, data_dir, "documents")
    store_path = create_scratch_folder(spark, "tokens")
    token_store = TokenStore.write(
        documents, store_path, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_store.documents().select("doc_id", "start", "n_tokens", checksum)
