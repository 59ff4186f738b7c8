"""Builders for valid rows whose fields tests can override. All names and numbers are synthetic."""

import importlib
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from feedgate import Run
from feedgate.cli import get_builtin_queries
from feedgate.custody import FEEDS
from feedgate.sources.folder import TableFolder
from feedgate.tables import FEED_LINES, core_tables

TODAY = date(2025, 9, 12)
RUN = Run(datetime(2025, 9, 12, 20), TODAY)
WEEKLY_TIMESTAMPS = [datetime(2025, 8, day, 18) for day in (1, 8, 15, 22, 29)]
ALL_TABLES = [*core_tables(FEEDS), FEED_LINES]
JOBS = get_builtin_queries()
JOBS["mask_accounts"] = partial(JOBS["mask_accounts"], secret="made up for the tests")

ACCOUNT, SECURITY = "0000000001", "SEC00000001"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def account(number=ACCOUNT, **changes):
    return {
        "account_number": number,
        "investor_name": "Test Investor",
        "currency_code": "USD",
        "account_type": "Pension",
        "country": "Chile",
        "region": "LATAM",
        "open_date": date(2020, 1, 1),
        "delivered_at": WEEKLY_TIMESTAMPS[0],
    } | changes


def security(security_id=SECURITY, **changes):
    return {
        "security_id": security_id,
        "security_name": "Test Ord",
        "asset_type": "Common Stock",
        "isin": None,
        "cusip": None,
        "delivered_at": WEEKLY_TIMESTAMPS[0],
    } | changes


def trade(transaction_id="TXN1", **changes):
    return {
        "transaction_id": transaction_id,
        "account_number": ACCOUNT,
        "security_id": SECURITY,
        "trade_date": date(2025, 7, 30),
        "settlement_date": date(2025, 8, 1),
        "quantity": 10,
        "price": Decimal("2.50"),
        "trade_amount": Decimal("25.00"),
        "status": "Settled",
        "currency_code": "USD",
        "delivered_at": WEEKLY_TIMESTAMPS[0],
    } | changes


def action(action_id="ACT1", **changes):
    return {
        "action_id": action_id,
        "security_id": SECURITY,
        "action_type": "Dividend",
        "action_date": date(2025, 7, 1),
        "amount": Decimal("0.50"),
        "delivered_at": WEEKLY_TIMESTAMPS[0],
    } | changes


def make_exception(key="TXN1", **changes):
    return {
        "snapshot_at": WEEKLY_TIMESTAMPS[0],
        "source_table": "staging.Transactions_Staging",
        "rule_id": "TRX_NegAmount",
        "severity": "High",
        "reason": "Amount is negative",
        "pk_1": key,
        "owner": "Trading Ops",
        "status": "Open",
        "details_json": None,
    } | changes


def arrow(table, rows):
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows=()):
    return spark.createDataFrame(arrow(table, rows), table.schema)


def write_export(folder, rows_by_table):
    """Write every table as Parquet and return the folder. Tables with no given rows are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        arrow_table = arrow(table, rows_by_table.get(table.name, ()))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def read_export(folder, *tables):
    """Return the exported rows of the given tables (all by default), keyed by table name."""
    table_names = [table.name for table in tables or ALL_TABLES]
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in table_names
    }


def get_reference_sql(job_name):
    """Return the reference SQL for a built-in job, or None if it has none."""
    module_name = get_builtin_queries()[job_name].__module__
    return getattr(
        importlib.import_module(f"{module_name}_sql"), job_name.upper(), None
    )


def run_sql(folder, sql):
    """Run a DuckDB query on an export; return (column, Spark type) pairs and a multiset of rows."""
    with duckdb.connect(config={"threads": 1}) as conn:
        for table in ALL_TABLES:
            conn.execute(
                f"CREATE TABLE {table.name} AS FROM '{folder}/{table.name}.parquet'"
            )
        result = conn.execute(sql)
        columns = [
            (name, _to_spark_type(str(type_))) for name, type_, *_ in result.description
        ]
        return columns, Counter(map(plain, result.fetchall()))


def _to_spark_type(duckdb_type):
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    type_mapping = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    return type_mapping.get(duckdb_type, duckdb_type.lower())


def make_warehouse(spark, tmp_path, **rows_by_table):
    export = TableFolder(spark, write_export(tmp_path / "export", rows_by_table))
    return export.working_copy(*core_tables(FEEDS))


def write_landing_file(root, feed, file_name, content):
    """Write CSV content, given as text or bytes, to the feed's landing folder."""
    folder = root / f"feed={feed.name}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )


def collect_multiset(df, *columns):
    """Collect all or selected columns as a multiset of tuples, or of values if one is selected."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else plain(row) for row in rows)


def plain(row):
    """Convert a row to a hashable tuple, rounding floats to remove floating-point noise."""
    return tuple(
        (
            tuple(v)
            if isinstance(v, list)
            else float(f"{v:.12g}") if isinstance(v, float) else v
        )
        for v in row
    )


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
