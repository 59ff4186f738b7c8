"""Dashboard KPIs for settlement and trade data quality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import TRADE_STATUSES, TRADES, UNKNOWN_REGION
from feedgate.functions.numbers import sum_money, percent
from feedgate.functions.text import fold, normalize_sql, normalize_value
from feedgate.operators.frames import create_inline_table, union_all
from feedgate.operators.joins import select_with_join_key, lookup
from feedgate.operators.rules import count_broken_rules


def settlement_by_region(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate volume, statuses and mean days to settle by account region, month and currency."""
    days_to_settle = "datediff(settlement_date, trade_date)"
    enriched = _with_region(trades, accounts).withColumn("status", fold("status"))
    return enriched.groupBy(
        "region",
        F.expr("trunc(trade_date, 'month') AS trade_month"),
        fold("currency_code").alias("currency_code"),
    ).agg(
        F.expr("count(*) AS trades"),
        *(
            F.expr(f"count_if(status = '{normalize_value(s)}') AS {s.lower()}")
            for s in TRADE_STATUSES
        ),
        sum_money("trade_amount").alias("total_amount"),
        F.expr(
            f"avg({days_to_settle}) FILTER (WHERE status = 'SETTLED') AS mean_settlement_days"
        ),
    )


def quality_by_region(staged: DataFrame, accounts: DataFrame, today: date) -> DataFrame:
    """Return the share of trades failing a row-level rule per ``level``: delivery, region, total."""
    checked = count_broken_rules(TRADES, staged, today)
    enriched = _with_region(checked, accounts).fillna({"region": UNKNOWN_REGION})
    counts = enriched.groupBy("region", "delivered_at").agg(
        F.expr("count(*) AS trades"), F.expr("count_if(broken_rules > 0) AS bad_trades")
    )
    levels = counts.selectExpr(
        "*", "explode(array('delivery', 'region', 'total')) AS level"
    )
    rolled_up = levels.withColumns(
        {
            "region": F.expr("if(level = 'total', NULL, region)"),
            "delivered_at": F.expr("if(level = 'delivery', delivered_at, NULL)"),
        }
    )
    # Add a zero row so that, unlike with rollup(), empty input still produces a grand total.
    zero_total = create_inline_table(
        staged.sparkSession, ["level", "trades", "bad_trades"], [("total", 0, 0)]
    )
    totals = (
        union_all([rolled_up, zero_total])
        .groupBy("level", "region", "delivered_at")
        .agg(F.expr("sum(trades) AS trades"), F.expr("sum(bad_trades) AS bad_trades"))
    )
    return totals.withColumn("bad_pct", percent("bad_trades", "trades"))


def find_frequent_violators(
    staged: DataFrame, today: date, one_in_n: int = 500
) -> DataFrame:
    """Return accounts with at least ``1 / one_in_n`` of all trades that fail a row-level rule."""
    checked = count_broken_rules(
        TRADES, staged.filter("account_number IS NOT NULL"), today
    )
    invalid_by_account = checked.filter("broken_rules > 0").groupBy(
        fold("account_number").alias("account_number")
    )
    account_counts = invalid_by_account.agg(F.count("*").alias("bad_trades"))
    total = account_counts.select(F.sum("bad_trades")).scalar()
    with_total = account_counts.withColumn("all_bad_trades", total)
    return with_total.filter(f"bad_trades * {one_in_n} >= all_bad_trades")


def _with_region(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    regions = select_with_join_key(
        accounts, "account_number", f"{normalize_sql('region')} AS region"
    )
    return lookup(trades, fold("account_number"), regions)
