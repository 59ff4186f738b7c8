"""Logistic regression on categorical features, trained on aggregated counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.runtime import materialize

NUM_HASHED_FEATURES = 1 << 12
# L2 regularization is equivalent to a zero-mean normal prior with this stddev, in log odds.
PRIOR_STDDEV = 1.0
# Training stops at convergence. Reaching this iteration limit raises an error.
MAX_ITERATIONS = 10_000


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_columns: Sequence[str],
    label: str,
    chance: str,
) -> DataFrame:
    """Fit a boolean ``label`` on ``train_df`` and add its predicted probability to ``scoring_df``.

    ``chance`` names the output column. Training rows are counted per feature combination in one
    pass and the model is fitted to those counts, so iteration cost does not grow with the history.
    Null or unseen feature values have no effect. If the training data lacks either class, all rows
    get the Laplace-smoothed positive rate.
    """
    counts_df = materialize(
        train_df.groupBy(
            *feature_columns, F.col(label).cast("double").alias("y")
        ).count()
    )
    total_count, positive_count = (
        counts_df.selectExpr("sum(count)", "sum(count * y)").fillna(0).first()
    )
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            chance, F.lit((positive_count + 1) / (total_count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        categoricalCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(
        labelCol="y",
        weightCol="count",
        regParam=1 / (PRIOR_STDDEV**2 * total_count),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(counts_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the model of {label} did not converge")
    predictions_df = model.transform(hasher.transform(scoring_df))
    return predictions_df.select(
        *scoring_df.columns, vector_to_array(F.col("probability"))[1].alias(chance)
    )
