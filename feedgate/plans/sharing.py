"""Shared tables for users without access to PII. Each refresh is a full overwrite."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import ACCOUNTS, SECURITIES, TRADES, UNKNOWN_REGION
from feedgate.functions.masking import redact, pseudonymize
from feedgate.functions.text import fold, normalize_sql
from feedgate.model import Field, Table
from feedgate.operators.joins import select_with_join_key, lookup
from feedgate.runtime import run_in_parallel
from feedgate.sources.storage import Storage
from feedgate.sources.warehouse import Batch, Warehouse

MASKED_ACCOUNTS = Table(
    "shared",
    "masked_accounts",
    (
        Field("account_token"),
        Field("account_last4"),
        Field("masked_name"),
        *map(ACCOUNTS.field, ("currency_code", "account_type", "country", "region")),
    ),
)

MASKED_TRADES = Table(
    "shared",
    "masked_trades",
    tuple(
        Field("account_token") if f.name == ACCOUNTS.key else f for f in TRADES.fields
    ),
)

DASHBOARD_TRADES = Table(
    "shared",
    "dashboard_trades",
    (
        TRADES.field("transaction_id"),
        *map(ACCOUNTS.field, ("region", "account_type", "country")),
        *map(SECURITIES.field, ("security_name", "asset_type")),
        *map(TRADES.field, ("trade_date", "status", "currency_code", "trade_amount")),
    ),
)


def publish_masked_tables(warehouse: Warehouse, secret: str) -> None:
    """Publish trusted accounts and trades with tokenized account numbers.

    Tokens are deterministic for a given secret, so the two tables can still be joined.
    """
    account_token = pseudonymize(fold(ACCOUNTS.key), secret)
    masked_cols = {
        "account_token": account_token,
        "account_last4": F.right(F.col(ACCOUNTS.key), F.lit(4)),
        "masked_name": redact(F.col("investor_name")),
    }
    accounts_df, trades_df = (
        warehouse.read(feed.trusted) for feed in (ACCOUNTS, TRADES)
    )
    masked_dfs = {
        MASKED_ACCOUNTS: accounts_df.withColumns(masked_cols),
        MASKED_TRADES: trades_df.withColumn("account_token", account_token),
    }

    def write_table(table: Table) -> Batch:
        folder = warehouse.write(table, masked_dfs[table].select(table.columns))
        return Batch(table, [folder], replaces_table=True)

    warehouse.commit(*run_in_parallel(warehouse.spark, write_table, masked_dfs))


def publish_dashboard_extract(
    warehouse: Warehouse, path: str | None = None
) -> DataFrame:
    """Publish trusted trades enriched with account and security attributes, and return the extract.

    The extract is written to ``path`` (by default ``dashboard`` in the warehouse) and partitioned
    by region, so storage permissions can restrict each dashboard to its regions. A refresh is
    written to a sibling directory and then swapped in. The previous extract is archived under
    ``<path>-retired``, which only its owner can access. If ``path`` contains anything else, it is
    left untouched and ``FileExistsError`` is raised.
    """
    trades_df = warehouse.read(TRADES.trusted)
    accounts_df = warehouse.read(ACCOUNTS.trusted)
    securities_df = warehouse.read(SECURITIES.trusted)
    region_sql = f"nullif({normalize_sql('region')}, '') AS region"
    account_lookup_df = select_with_join_key(
        accounts_df, ACCOUNTS.key, region_sql, "account_type", "country"
    )
    security_lookup_df = select_with_join_key(
        securities_df, SECURITIES.key, "security_name", "asset_type"
    )
    enriched_df = lookup(trades_df, fold(ACCOUNTS.key), account_lookup_df)
    enriched_df = lookup(
        enriched_df, fold(SECURITIES.key), security_lookup_df, sample_from=trades_df
    )
    extract_df = enriched_df.fillna({"region": UNKNOWN_REGION}).selectExpr(
        *DASHBOARD_TRADES.casts
    )

    path = (path or f"{warehouse.root}/dashboard").rstrip("/")
    storage = Storage(warehouse.spark, path)
    archive_path = f"{path}-retired"
    refresh_id = uuid4().hex
    if any(not name.startswith("region=") for name in storage.names(path)):
        raise FileExistsError(f"{path} holds something other than a dashboard extract")
    extract_df.write.partitionBy("region").parquet(f"{path}-{refresh_id}")
    if storage.exists(path):
        storage.make_folder(archive_path)
        storage.make_private(archive_path)
        storage.move(path, f"{archive_path}/before-{refresh_id}")
    storage.move(f"{path}-{refresh_id}", path)
    published_df = warehouse.spark.read.schema(DASHBOARD_TRADES.schema).parquet(path)
    return published_df.select(DASHBOARD_TRADES.columns)
