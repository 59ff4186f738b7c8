from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from feedgate.llm.fingerprints import (
    SyncmerConfig,
    format_fingerprint,
    likeness,
    match_anchors,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def positions(fingerprint):
    return [anchor >> 32 for anchor in fingerprint]


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    for column in df.columns:
        df = with_fingerprints(df, text=column, fingerprint=column)
    cols = F.col("one"), F.col("other")
    metrics = (
        likeness(*cols),
        match_anchors(*cols),
        SyncmerConfig().shared_passage(*cols),
    )
    return df.select(*metrics).toDF("likeness", "matches", "passage").collect()


@pytest.mark.parametrize(
    ("k", "s", "vocabulary"), [(6, 2, 5_000), (9, 1, 4), (4, 3, 50)]
)
def test_anchors_are_closed_syncmers(spark, k, s, vocabulary):
    words = generate_text(1, 2_000, vocabulary).split()
    smers_df = spark.createDataFrame(
        [words[i : i + s] for i in range(len(words) - s + 1)]
    )
    smer_hashes = [
        row[0] for row in smers_df.select(F.xxhash64(*smers_df.columns)).collect()
    ]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    (row,) = with_fingerprints(
        documents(spark, [" ".join(words)]), SyncmerConfig(k, s)
    ).collect()
    assert positions(row.fingerprint) == expected
    assert max(right - left for left, right in pairwise(expected)) <= k - s


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    passage = generate_text(1, 200)
    left_text = f"{generate_text(2, 30)} {passage} {generate_text(3, 70)}"
    right_text = f"{generate_text(4, 100)}\n{passage} {passage}"
    (result,) = compute_similarities(spark, [(left_text, right_text)])
    assert {right - left for left, right in result.matches} == {70}
    assert 30 <= result.passage.left_start < 35
    assert result.passage.right_start == result.passage.left_start + 70
    assert 192 <= result.passage.words <= 200 and result.passage.anchors == len(
        result.matches
    )
    assert 0.35 < result.likeness < 0.6


def test_similarity_of_identical_overlapping_and_unrelated_texts(spark):
    text = generate_text(1, 400)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    pairs = [
        (text, text),
        (None, " "),
        ("a b", "a b"),
        ("a b", "a c"),
        (text, generate_text(2, 400)),
    ]
    results = compute_similarities(
        spark, [*pairs, (text, ""), (cjk_text, cjk_text[50:])]
    )
    assert [row.likeness for row in results] == [
        1,
        1,
        1,
        0,
        0,
        0,
        pytest.approx(0.9, abs=0.03),
    ]
    assert [row.passage is None for row in results] == [
        False,
        True,
        False,
        True,
        True,
        True,
        False,
    ]


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300_000)] * 2
    df = with_conflicting_columns(documents(spark, texts), "fingerprint", "a.b")
    fingerprinted_df = with_fingerprints(df).withColumn(
        "spelt", format_fingerprint(F.col("fingerprint"))
    )
    results = fingerprinted_df.collect()
    fingerprints = [row.fingerprint for row in results]
    assert [bool(fp) for fp in fingerprints] == [
        bool((text or "").strip()) for text in texts
    ]
    assert fingerprints[: len(texts) // 2] * 2 == fingerprints
    assert positions(fingerprints[-1])[-1] >= 300_000 - 10
    assert [
        [int(anchor, 16) for anchor in row.spelt.split()] for row in results
    ] == fingerprints
    assert (
        not uses_python_udf(fingerprinted_df)
        and with_fingerprints(df.limit(0)).collect() == []
    )
