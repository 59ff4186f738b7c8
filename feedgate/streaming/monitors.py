"""Data quality monitors for the trades stream.

Trades can arrive months late and IDs can recur at any time, so no monitor uses a watermark to evict
state. Unbounded state is stored in warehouse tables, and each micro-batch shuffles only the state
rows that pass a Bloom filter built from its keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.custody import ACCOUNTS, TRADES
from feedgate.functions.text import fold
from feedgate.model import DELIVERED_AT, Feed, Field, Table
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, KeyBloomFilter, select_with_join_key, lookup
from feedgate.operators.rules import count_broken_rules
from feedgate.runtime import session_with_conf
from feedgate.sources.inbox import Inbox
from feedgate.sources.warehouse import Batch, Warehouse
from feedgate.streaming.sink import start_exactly_once, start_stream

# There is one row of state per calendar day, so a few state partitions are enough at any scale.
DAILY_STATE_PARTITIONS = 4

DAILY_QUALITY = Table(
    "monitoring",
    "daily_trade_quality",
    (
        Field("trade_date", "date"),
        Field("trades", "bigint"),
        Field("late_trades", "bigint"),
        Field("bad_trades", "bigint"),
        Field("exception_rows", "bigint"),
    ),
)

# Deliveries already processed by the monitors, stored as one batch per feed.
SEEN_DELIVERIES = Table("monitoring", "seen_deliveries", (DELIVERED_AT,))

SEEN_TRADE_IDS = Table(
    "monitoring",
    "seen_trade_ids",
    (Field("transaction_id"), DELIVERED_AT, Field("copies", "bigint")),
)

DUPLICATE_ALERTS = Table(
    "monitoring",
    "duplicate_trade_alerts",
    (
        Field("transaction_id"),
        DELIVERED_AT,
        Field("first_delivered_at", "timestamp_ntz"),
        Field("copies", "bigint"),
        Field("earlier_copies", "bigint"),
    ),
)

SEEN_ACCOUNTS = Table(
    "monitoring", "seen_accounts", (Field("account_number"), DELIVERED_AT)
)

PENDING_TRADES = Table(
    "monitoring",
    "waiting_trades",
    (Field("transaction_id"), Field("account_number"), DELIVERED_AT),
)

ACCOUNT_MATCHES = Table(
    "monitoring",
    "account_matches",
    (
        *PENDING_TRADES.fields,
        Field("account_delivered_at", "timestamp_ntz"),
        Field("outcome"),
    ),
)

ON_TIME = "on_time"
WAITED = "waited"
UNMATCHED = "unmatched"
WAITING = "waiting"


def start_daily_quality(
    warehouse: Warehouse,
    inbox: Inbox,
    today: date | None = None,
    late_after_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`DAILY_QUALITY`: trade, late trade and rule violation counts per trade date.

    If ``today`` is not set, each micro-batch is validated against the date on which it runs.
    """
    conf = {"spark.sql.shuffle.partitions": str(DAILY_STATE_PARTITIONS)}
    trades_df = inbox.stream(TRADES, session=session_with_conf(warehouse.spark, conf))
    is_late = f"datediff(date(delivered_at), trade_date) > {late_after_days}"
    daily_df = (
        count_broken_rules(TRADES, trades_df, today)
        .groupBy("trade_date")
        .agg(
            F.expr("count(*) AS trades"),
            F.expr(f"count_if({is_late}) AS late_trades"),
            F.expr("count_if(broken_rules > 0) AS bad_trades"),
            F.expr("sum(broken_rules) AS exception_rows"),
        )
    )

    def write_counts(counts_df: DataFrame, _: int) -> None:
        warehouse.replace(DAILY_QUALITY, counts_df)

    return start_stream(
        warehouse, DAILY_QUALITY.name, daily_df, write_counts, interval, "complete"
    )


def start_duplicate_alerts(
    warehouse: Warehouse, inbox: Inbox, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to :data:`DUPLICATE_ALERTS` when a trade ID recurs in a later delivery.

    Resending a delivery does not raise additional alerts.
    """

    def write_alerts(batch_df: DataFrame) -> list[Batch]:
        seen_ids_df = warehouse.read(SEEN_TRADE_IDS)
        deliveries_df = warehouse.read(SEEN_DELIVERIES, [TRADES.name])
        trades_df = lookup(
            batch_df, F.col("delivered_at"), deliveries_df.toDF(KEY), "anti"
        )
        counts_df = trades_df.groupBy("transaction_id", "delivered_at").agg(
            F.count("*").alias("copies")
        )
        id_folders = [warehouse.write(SEEN_TRADE_IDS, counts_df)]
        new_ids_df = warehouse.read_folders(SEEN_TRADE_IDS, id_folders)
        alert_folders = [
            warehouse.write(
                DUPLICATE_ALERTS, _find_duplicate_occurrences(new_ids_df, seen_ids_df)
            )
        ]
        deliveries_batch = _record_deliveries(warehouse, TRADES, new_ids_df)
        return [
            Batch(SEEN_TRADE_IDS, id_folders),
            Batch(DUPLICATE_ALERTS, alert_folders),
            deliveries_batch,
        ]

    trades_with_id_df = inbox.stream(TRADES).filter("transaction_id IS NOT NULL")
    ids_df = trades_with_id_df.select(
        fold("transaction_id").alias("transaction_id"), "delivered_at"
    )
    return start_exactly_once(
        warehouse, DUPLICATE_ALERTS.name, ids_df, write_alerts, interval
    )


def start_account_matching(
    warehouse: Warehouse,
    inbox: Inbox,
    wait_hours: int = 14 * 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Match trades whose account is not in the trusted table to that account's first delivery.

    A trade stays in :data:`PENDING_TRADES` until its account arrives or the accounts stream
    advances more than ``wait_hours`` past the trade's delivery time. It then moves to
    :data:`ACCOUNT_MATCHES`. Only the accounts stream advances event time, so trades that arrive
    ahead of it never time out prematurely.
    """

    def write_matches(batch_df: DataFrame) -> list[Batch]:
        trusted_keys_df = select_with_join_key(
            warehouse.read(ACCOUNTS.trusted), ACCOUNTS.key
        )
        # Keep all account rows, since a load may have promoted an account that has pending trades.
        trade_account_key = F.when(F.col("feed") == TRADES.name, fold(ACCOUNTS.key))
        filtered_df = lookup(batch_df, trade_account_key, trusted_keys_df, "anti")
        feed_partitions = warehouse.write_split(PENDING_TRADES, filtered_df, by="feed")

        def read_with_new_rows(table: Table, feed: Feed) -> DataFrame:
            return warehouse.read_folders(
                table, warehouse.folders(table) + feed_partitions.of(feed.name)
            )

        trades_df = read_with_new_rows(PENDING_TRADES, TRADES)
        accounts_df = read_with_new_rows(SEEN_ACCOUNTS, ACCOUNTS)
        new_accounts_df = warehouse.read_folders(
            SEEN_ACCOUNTS, feed_partitions.of(ACCOUNTS.name)
        )
        deliveries_batch = _record_deliveries(warehouse, ACCOUNTS, new_accounts_df)
        deliveries_df = warehouse.read_folders(
            SEEN_DELIVERIES, deliveries_batch.folders
        )
        outcomes_df = _match_accounts(trades_df, accounts_df, deliveries_df, wait_hours)
        outcome_partitions = warehouse.write_split(
            ACCOUNT_MATCHES, outcomes_df, by="outcome"
        )
        return [
            deliveries_batch,
            Batch(SEEN_ACCOUNTS, feed_partitions.of(ACCOUNTS.name)),
            Batch(ACCOUNT_MATCHES, outcome_partitions.of(ON_TIME, WAITED, UNMATCHED)),
            Batch(PENDING_TRADES, outcome_partitions.of(WAITING), replaces_table=True),
        ]

    trades_df = inbox.stream(TRADES).select("feed", *PENDING_TRADES.columns)
    accounts_df = inbox.stream(ACCOUNTS).select("feed", *SEEN_ACCOUNTS.columns)
    combined_df = union_all([trades_df, accounts_df]).filter(F.isnotnull(ACCOUNTS.key))
    return start_exactly_once(
        warehouse, ACCOUNT_MATCHES.name, combined_df, write_matches, interval
    )


def account_matches(warehouse: Warehouse) -> DataFrame:
    """Return all match results so far, reporting pending trades as unmatched."""
    pending_df = warehouse.read(PENDING_TRADES).withColumn("outcome", F.lit(UNMATCHED))
    return union_all([warehouse.read(ACCOUNT_MATCHES), pending_df])


def _record_deliveries(warehouse: Warehouse, feed: Feed, df: DataFrame) -> Batch:
    deliveries_df = warehouse.read(SEEN_DELIVERIES, [feed.name]).union(
        df.select("delivered_at")
    )
    return Batch(
        SEEN_DELIVERIES,
        [warehouse.write(SEEN_DELIVERIES, deliveries_df.distinct())],
        feed.name,
    )


def _find_duplicate_occurrences(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return new rows whose trade ID also occurs in an earlier delivery.

    Assumes at most one row per trade ID and delivery.
    """
    candidates_df = KeyBloomFilter.of(new_df, F.col("transaction_id")).narrow(
        seen_df, F.col("transaction_id")
    )
    occurrences_df = union_all(
        [new_df.withColumn("is_new", F.lit(True)), candidates_df]
    )
    id_window = Window.partitionBy("transaction_id").orderBy("delivered_at")
    preceding_window = id_window.rowsBetween(Window.unboundedPreceding, -1)
    with_history_df = occurrences_df.withColumns(
        {
            "first_delivered_at": F.min("delivered_at").over(preceding_window),
            "earlier_copies": F.sum("copies").over(preceding_window),
        }
    )
    duplicates_df = with_history_df.filter(
        "is_new AND first_delivered_at < delivered_at"
    )
    return duplicates_df.select(DUPLICATE_ALERTS.columns)


def _match_accounts(
    trades_df: DataFrame,
    accounts_df: DataFrame,
    deliveries_df: DataFrame,
    wait_hours: int,
) -> DataFrame:
    """Join each trade to its account's first delivery and add the current match ``outcome``."""
    candidates_df = KeyBloomFilter.of(trades_df, fold(ACCOUNTS.key)).narrow(
        accounts_df, fold(ACCOUNTS.key)
    )
    arrivals_by_account = select_with_join_key(
        candidates_df, ACCOUNTS.key, "delivered_at"
    ).groupBy(KEY)
    first_arrivals_df = arrivals_by_account.agg(
        F.min("delivered_at").alias("arrived_at")
    )
    joined_df = lookup(trades_df, fold(ACCOUNTS.key), first_arrivals_df)
    arrived_at = F.col("arrived_at")
    max_event_time = deliveries_df.select(F.max("delivered_at")).scalar()
    deadline = F.expr(f"delivered_at + INTERVAL {wait_hours} HOURS")
    outcome = (
        F.when(arrived_at <= F.col("delivered_at"), ON_TIME)
        .when(arrived_at <= deadline, WAITED)
        .when(max_event_time > deadline, UNMATCHED)
        .otherwise(WAITING)
    )
    return joined_df.select(
        *PENDING_TRADES.columns,
        F.when(arrived_at <= deadline, arrived_at).alias("account_delivered_at"),
        outcome.alias("outcome"),
    )
