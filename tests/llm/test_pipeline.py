from collections import Counter

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from tests.llm.corpora import (
    mutate_text,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_tokenizing import get_reference_token_ids


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the corpus directory and the expected rows after each filtering stage."""
    passage = generate_text(1_000, 60)
    duplicate_text = generate_text(1_001, 100)
    long_text = generate_text(1_002, 100_000)
    clean = [
        (seed, generate_text(seed, 50).replace(" ", "\n", 3)) for seed in range(40)
    ]
    clean += [(100, None), (101, ""), (None, "no id"), (102, long_text)]
    # "Grumblewort" is a synthetic toxic term.
    toxic = [
        (seed, f"grumblewort {generate_text(seed, 50)} Grumblewort!")
        for seed in range(40, 60)
    ]
    overlapping = [
        (200, f"{generate_text(200, 80)} {passage}"),
        (201, f"{passage} {generate_text(201, 80)}"),
    ]
    duplicates = [
        (300, duplicate_text),
        (300, duplicate_text),
        (301, mutate_text(duplicate_text, 1, 1)),
    ]
    toxic.append((299, f"{duplicate_text} grumblewort grumblewort"))

    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(spark, clean + toxic + overlapping + duplicates)
    docs_df = docs_df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_conflicting_columns(
        docs_df, "toxic", "kept", "n_removed", "row", "length", "a.b"
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.range(50).selectExpr("id AS doc_id", "int(id >= 40) AS toxic")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    trimmed = [(200, generate_text(200, 80)), (201, generate_text(201, 80))]
    expected_by_stage = [
        clean + overlapping + duplicates,
        clean + overlapping + duplicates[:1],
        clean + trimmed + duplicates[:1],
    ]
    return str(corpus_dir), expected_by_stage


def test_each_stage_filters_previous_stage_output(spark, corpus, tmp_path):
    corpus_dir, expected_by_stage = corpus
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for (name, stage), expected in zip(PIPELINE_STAGES, expected_by_stage):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_dtypes
        assert Counter(map(tuple, docs_df.collect())) == Counter(
            (doc_id, text, None, None if text is None else len(text), *["mine"] * 6)
            for doc_id, text in expected
        )


def test_full_pipeline_packs_retained_documents(spark, corpus):
    corpus_dir, expected_by_stage = corpus
    doc_ids, texts = zip(*expected_by_stage[-1])
    token_counts = [
        len(ids) + 1 for ids in get_reference_token_ids("word_bpe_49k.json", texts)
    ]
    packed_lengths_df = run(spark, corpus_dir).groupBy("doc_id").sum("length")
    assert dict(packed_lengths_df.collect()) == dict(zip(doc_ids, token_counts))


@pytest.mark.parametrize(
    "stage", dict(PIPELINE_STAGES).values(), ids=dict(PIPELINE_STAGES)
)
def test_empty_input(spark, corpus, stage):
    corpus_dir, _ = corpus
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    assert stage(spark, empty_df, corpus_dir).collect() == []
