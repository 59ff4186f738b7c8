"""Anomaly scoring for trades that pass all rules but are outliers for their security or account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import TRADES
from feedgate.functions.text import fold
from feedgate.operators.constraints import with_violations
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.rules import count_broken_rules

# Weight of the prior, in trades, when shrinking estimates from a short history towards it.
PRIOR_TRADES = 5
# Prior standard deviation of a security's log prices, assumed until it has a history.
DEFAULT_PRICE_STDDEV = 0.1
# Baseline log-scale noise, combined with each signal's own standard deviation. Without it, small
# deviations in a near-constant signal would outrank gross errors in the others.
BASE_STDDEV = 0.15

_IQR_PER_SIGMA = 1.349
_SIGNALS = ("price", "size", "amount")


def score_trades(staged_df: DataFrame, history_df: DataFrame, today: date) -> DataFrame:
    """Add an ``anomaly_score`` and the ``main_signal`` that produced it to each staged trade.

    The score is the maximum of three log-scale z-scores: ``price_score`` against the security's
    prices, ``size_score`` against the account's quantities, and ``amount_score`` against quantity
    times price. A z-score is null if it cannot be computed. Baselines use the median and IQR, so
    outliers in the history do not mask new ones.

    Trades that violate a row-level rule or a constraint are flagged ``already_caught`` and score 0,
    so the highest scores go to errors that would otherwise reach the trusted layer.
    """
    log_price = _log_magnitude_sql("price")
    log_size = _log_magnitude_sql("quantity")
    global_stats = (
        history_df.selectExpr(f"{log_size} AS value")
        .agg(*_build_baseline_aggregates("size"))
        .first()
    )
    price_stats_df = (
        select_with_join_key(history_df, "security_id", f"{log_price} AS value")
        .groupBy(KEY)
        .agg(*_build_baseline_aggregates("price"))
    )
    size_stats_df = (
        select_with_join_key(history_df, "account_number", f"{log_size} AS value")
        .groupBy(KEY)
        .agg(*_build_baseline_aggregates("size"))
    )
    trades_df = with_violations(
        TRADES, count_broken_rules(TRADES, staged_df, today), today
    )
    trades_df = lookup(trades_df, fold("security_id"), price_stats_df)
    trades_df = lookup(
        trades_df, fold("account_number"), size_stats_df, sample_from=staged_df
    )

    price_score = _z_score_sql(
        log_price,
        "price_centre",
        _shrink_to_prior_sql("price", "spread", DEFAULT_PRICE_STDDEV),
    )
    size_score = "double(NULL)"
    if global_stats.size_trades:
        centre = _shrink_to_prior_sql("size", "centre", global_stats.size_centre)
        size_score = _z_score_sql(
            log_size,
            centre,
            _shrink_to_prior_sql("size", "spread", global_stats.size_spread),
        )
    amount_score = _z_score_sql(
        _log_magnitude_sql("trade_amount"), _log_magnitude_sql("quantity * price"), "0"
    )
    scored_df = trades_df.selectExpr(
        *staged_df.columns,
        "broken_rules > 0 OR breaches IS NOT NULL AS already_caught",
        f"{price_score} AS price_score",
        f"{size_score} AS size_score",
        f"{amount_score} AS amount_score",
    )
    max_score = F.when(
        ~F.col("already_caught"), F.greatest(*(f"{s}_score" for s in _SIGNALS))
    )
    when_clauses = " ".join(
        f"WHEN {signal}_score THEN '{signal}'" for signal in _SIGNALS
    )
    anomaly_df = scored_df.withColumn("anomaly_score", max_score)
    result_df = anomaly_df.withColumn(
        "main_signal", F.expr(f"CASE anomaly_score {when_clauses} END")
    )
    return result_df.fillna(0.0, "anomaly_score")


def _log_magnitude_sql(value: str) -> str:
    """Return SQL that log-scales the absolute value in cents, using asinh to handle zero."""
    return f"asinh(abs(double({value})) * 100)"


def _z_score_sql(value: str, centre: str, stddev: str) -> str:
    return f"abs({value} - {centre}) / hypot({stddev}, {BASE_STDDEV}D)"


def _build_baseline_aggregates(signal: str) -> list:
    quartiles = "percentile_approx(value, array(0.25, 0.5, 0.75), 1000)"
    return [
        F.expr(f"count(value) AS {signal}_trades"),
        F.expr(f"{quartiles}[1] AS {signal}_centre"),
        F.expr(
            f"({quartiles}[2] - {quartiles}[0]) / {_IQR_PER_SIGMA}D AS {signal}_spread"
        ),
    ]


def _shrink_to_prior_sql(signal: str, statistic: str, prior: float) -> str:
    """Return SQL that shrinks a per-key statistic towards ``prior``, weighted by trade count."""
    weighted_sum = f"{signal}_trades * {signal}_{statistic} + {PRIOR_TRADES * prior}D"
    return f"coalesce(({weighted_sum}) / ({signal}_trades + {PRIOR_TRADES}), {prior}D)"
