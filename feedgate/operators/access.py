"""Row-level filters by region. They only filter reports; storage permissions must secure files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold, normalize_sql, normalize_value
from feedgate.operators.joins import KEY, select_with_join_key, lookup


def visible_accounts(accounts: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Return accounts in the user's granted regions. A missing grant or region denies access."""
    regions = select_with_join_key(
        grants.filter(fold("user_email") == normalize_value(user)), "region"
    ).distinct()
    return lookup(accounts, fold("region"), regions, "semi")


def visible_trades(
    trades: DataFrame, accounts: DataFrame, grants: DataFrame, user: str
) -> DataFrame:
    """Return trades on the accounts that the user can access."""
    account_keys = select_with_join_key(
        visible_accounts(accounts, grants, user), "account_number"
    )
    return lookup(trades, fold("account_number"), account_keys, "semi")


def review_entitlements(
    grants: DataFrame, accounts: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each user's ``regions`` with ``visible_accounts`` and ``visible_trades`` counts.

    Trades are pre-aggregated by account, and accounts by region, before the join to grants.
    """
    trade_counts = select_with_join_key(trades, "account_number").groupBy(KEY).count()
    account_regions = select_with_join_key(
        accounts, "account_number", f"{normalize_sql('region')} AS region"
    )
    region_counts = (
        account_regions.join(trade_counts, KEY, "left")
        .groupBy("region")
        .agg(F.count("*").alias("accounts"), F.sum("count").alias("trades"))
    )
    user_regions = grants.select(
        *(fold(name).alias(name) for name in ("user_email", "region"))
    )
    return (
        user_regions.distinct()
        .join(region_counts, "region", "left")
        .groupBy("user_email")
        .agg(
            F.expr("sort_array(collect_list(region)) AS regions"),
            F.expr("coalesce(sum(accounts), 0) AS visible_accounts"),
            F.expr("coalesce(sum(trades), 0) AS visible_trades"),
        )
    )


def measure_k_anonymity(
    df: DataFrame, quasi_identifiers: Sequence[str], k: int = 5
) -> DataFrame:
    """Return a one-row k-anonymity summary over the ``quasi_identifiers`` columns.

    Out of ``row_count`` rows, ``unique_rows`` are in a group of one and ``exposed_rows`` are in a
    group smaller than ``k``. Anyone who knows a person's values can re-identify such rows.
    """
    return (
        df.groupBy(*map(fold, quasi_identifiers))
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "count_if(count = 1) AS unique_rows",
            f"coalesce(sum(count) FILTER (WHERE count < {k}), 0) AS exposed_rows",
        )
    )
