"""Risk models for prioritizing work. Each trains on data before a cutoff and scores the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.text import fold, normalize_sql, literal
from feedgate.learning.classifier import predict_probability
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.triage import ISSUE_KEY, has_status
from feedgate.tables import IGNORED, RESOLVED

# Each extra occurrence of an issue is less informative, so counts are bucketed on a log scale.
BUCKETS_PER_DOUBLING = 3


def predict_settlement_risk(
    trades_df: DataFrame, accounts_df: DataFrame, securities_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the failure probability of settled or failed trades on or after ``cutoff``.

    Returns the ``failed`` label and its probability ``p_failed``. The model trains on earlier
    trades using only features known at trade time: account country and type, asset type and size.
    """

    def normalize_columns(*columns: str) -> list[str]:
        return [f"{normalize_sql(column)} AS {column}" for column in columns]

    account_features_df = select_with_join_key(
        accounts_df, "account_number", *normalize_columns("country", "account_type")
    )
    security_features_df = select_with_join_key(
        securities_df, "security_id", *normalize_columns("asset_type")
    )

    def build_features(date_filter: str) -> DataFrame:
        closed_df = trades_df.filter(
            f"({has_status('Settled')} OR {has_status('Failed')}) AND {date_filter}"
        )
        labeled_df = closed_df.selectExpr(
            "transaction_id",
            "account_number",
            "security_id",
            f"{has_status('Failed')} AS failed",
            "int(log(3, greatest(quantity, 1))) AS size_band",
        )
        enriched_df = lookup(labeled_df, fold("account_number"), account_features_df)
        return lookup(
            enriched_df,
            fold("security_id"),
            security_features_df,
            sample_from=labeled_df,
        )

    train_df, scoring_df = (
        build_features(f"trade_date {op} {literal(cutoff)}") for op in ("<", ">=")
    )
    feature_columns = ["country", "account_type", "asset_type", "size_band"]
    predictions_df = predict_probability(
        train_df, scoring_df, feature_columns, label="failed", chance="p_failed"
    )
    return predictions_df.select("transaction_id", "failed", "p_failed")


def predict_ignore_risk(log_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``p_ignored``, the probability that an exception is ignored rather than resolved.

    Scores log rows on or after ``cutoff`` with a model trained on earlier closed rows. The features
    are the rule and the number of runs in which the issue had occurred by then, since stewards tend
    to ignore recurring issues.
    """
    occurrence_key = F.expr(f"struct({ISSUE_KEY} AS issue, snapshot_at)")
    occurrences_df = (
        log_df.filter("pk_1 IS NOT NULL").select(occurrence_key.alias(KEY)).distinct()
    )
    running_count = F.row_number().over(
        Window.partitionBy(f"{KEY}.issue").orderBy(f"{KEY}.snapshot_at")
    )
    bucketed_df = occurrences_df.withColumn(
        "sightings", F.round(BUCKETS_PER_DOUBLING * F.log2(running_count))
    )
    label_sql = f"if({has_status(IGNORED)} OR {has_status(RESOLVED)}, {has_status(IGNORED)}, NULL)"
    features_df = lookup(log_df, occurrence_key, bucketed_df).selectExpr(
        "snapshot_at",
        "source_table",
        "rule_id",
        "pk_1",
        f"{label_sql} AS ignored",
        "sightings",
    )
    is_before_cutoff = f"date(snapshot_at) < {literal(cutoff)}"
    train_df = features_df.filter(f"{is_before_cutoff} AND ignored IS NOT NULL")
    scoring_df = features_df.filter(f"NOT {is_before_cutoff}")
    predictions_df = predict_probability(
        train_df, scoring_df, ["rule_id", "sightings"], "ignored", "p_ignored"
    )
    return predictions_df.drop("sightings")
