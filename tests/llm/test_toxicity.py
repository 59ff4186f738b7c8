import random

import numpy as np
import pyarrow as pa
import pytest

from feedgate.llm.ordinal import predict_expected_grades, fit_cumulative_link
from feedgate.llm.toxicity import SeverityModel, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, grade int"
# Synthetic toxic word stems, keyed by severity grade.
TOXIC_STEMS_BY_GRADE = {1: "grumbl", 2: "snarfl", 3: "vorpal"}


def generate_graded_text(seed, grade, suffixes=("ed", "ing", "y", "ish", "ers")):
    rng = random.Random(seed)
    toxic_words = (
        [TOXIC_STEMS_BY_GRADE[grade] + rng.choice(suffixes) for _ in range(2)]
        if grade
        else []
    )
    return " ".join([generate_text(seed, rng.randrange(10, 300)), *toxic_words])


@pytest.fixture(scope="module")
def model(spark):
    grades = [max(seed % 8 - 4, 0) for seed in range(800)]
    texts = [generate_graded_text(seed, grade) for seed, grade in enumerate(grades)]
    texts, grades = texts + [texts[7]] * 300, grades + [3] * 300
    labels = [*enumerate(grades), (7, 0), (None, 3), (0, None), (10**6, 3)]
    return SeverityModel.fit(
        documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-0.5, 1.0, 2.5]
    features = rng.random((30_000, 3)) < 0.3
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_columns = [
        (np.flatnonzero(column), np.ones(column.sum())) for column in features.T
    ]
    fitted_params = fit_cumulative_link(
        sparse_columns, levels, penalty=0.5, tolerance=1e-8
    )
    assert np.allclose(fitted_params, [weights, thresholds], atol=0.08)


def test_expected_severity_uses_grade_scale():
    severity = predict_expected_grades(
        np.array([-50, 0, 50]), np.array([-25, 25]), np.array([1, 2, 10])
    )
    assert np.allclose(severity, [1, 2, 10])


def test_predicts_grades_for_held_out_texts_with_unseen_suffixes(model):
    grades = np.arange(400) % 4
    texts = [
        generate_graded_text(5_000 + seed, grade, ["ness,"])
        for seed, grade in enumerate(grades)
    ]
    severity = model.severity(
        pa.array([f"“{text.upper()}”" for text in texts])
    ).to_numpy()
    assert np.mean(severity.round() == grades) > 0.99
    assert len(model.weights) < 30 and np.all(np.diff(model.thresholds) > 0)


def test_edge_cases_are_not_flagged_and_long_texts_are_not_truncated(spark, model):
    long_text = generate_text(1, 300_000)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, "twice"),
        (20, "twice"),
    ]
    docs_df = make_documents_df(spark, [*clean_rows, (30, f"{long_text} vorpaled")])
    conflicting_df = with_conflicting_columns(docs_df, "severity", "toxic", "a.b")
    assert [
        row.doc_id
        for row in score_toxicity(conflicting_df, model).collect()
        if row.toxic
    ] == [30]
    assert [row[:3] for row in drop_toxic(conflicting_df, model).collect()] == [
        (*row, "mine") for row in clean_rows
    ]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "severity"),
    [([], 0), ([(0, 2), (1, 2)], 2), ([(0, 0), (1, 0), (2, 1)], 1 / 3)],
)
def test_insufficient_training_data_yields_constant_model(spark, labels, severity):
    docs_df = with_conflicting_columns(documents(spark, ["a", None, "b"]), "grade")
    constant_model = SeverityModel.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    actual = [row.severity for row in score_toxicity(docs_df, constant_model).collect()]
    assert actual == pytest.approx([severity] * 3)


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    docs_df = spark.read.parquet(str(sample_data / "sf0.1" / "documents.parquet"))
    labels_df = spark.read.parquet(str(sample_data / "sf0.1" / "labels.parquet"))
    labels_df = labels_df.selectExpr("doc_id", "toxic AS grade")
    fitted_model = SeverityModel.fit(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), fitted_model
    )
    positive_rates = dict(
        held_out_df.selectExpr("grade", "int(toxic) t")
        .groupBy("grade")
        .avg("t")
        .collect()
    )
    # Some sample documents are labelled toxic but contain no toxic words, which limits recall.
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005
