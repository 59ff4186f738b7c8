"""Tests for masking, regional access control and lineage. Users, names and secrets are fake."""

import hashlib
import hmac
import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedgate.custody import ACCOUNTS, FEEDS
from feedgate.functions.masking import pseudonymize
from feedgate.operators.access import visible_accounts
from feedgate.plans import sharing
from feedgate.queries import audits, governance
from feedgate.queries.cleansing_sql import CLEANSING_LINEAGE
from feedgate.queries.intake_sql import CSV_REJECTS
from feedgate.tables import GRANTS
from tests.builders import (
    account,
    collect_multiset,
    make_df,
    read_export,
    run_sql,
    trade,
    make_warehouse,
)
from tests.load_model import normalize_text

ACCOUNT_NUMBER = "4400123987"


def get_table_path(warehouse, table):
    (folder,) = warehouse.folders(table)
    return Path(urlparse(folder).path)


def test_token_is_hmac_and_never_contains_plaintext(spark):
    cases = [(ACCOUNT_NUMBER, "one"), (ACCOUNT_NUMBER, "two"), ("7", "one")]
    tokens = (
        spark.range(1)
        .select(*(pseudonymize(F.lit(v), secret) for v, secret in cases))
        .first()
    )
    key = hashlib.sha256(b"one").digest()
    assert (
        tokens[0]
        == hmac.new(key, ACCOUNT_NUMBER.encode(), "sha256").hexdigest()
        != tokens[1]
    )
    assert "7" not in tokens[2]
    with pytest.raises(ValueError):
        pseudonymize(F.lit(ACCOUNT_NUMBER), "")


def test_tokens_preserve_join_between_accounts_and_trades(spark, awkward_export):
    tables = read_export(awkward_export)
    trade_accounts = [
        normalize_text(row["account_number"]) for row in tables["trusted_trades"]
    ]
    account_numbers = [row["account_number"] for row in tables["trusted_accounts"]]
    masked = governance.mask_accounts(spark, awkward_export, "test secret").collect()

    assert len({row.account_token for row in masked}) == len(account_numbers)
    assert len({row.masked_name for row in masked}) == 1
    expected = sorted(
        (number[-4:], trade_accounts.count(normalize_text(number)))
        for number in account_numbers
    )
    assert sorted((row.account_last4, row.trades) for row in masked) == expected


def test_published_files_exclude_names_account_numbers_and_secrets(spark, tmp_path):
    tables = {
        "trusted_accounts": [account(ACCOUNT_NUMBER)],
        "trusted_trades": [trade(account_number=ACCOUNT_NUMBER)],
    }
    warehouse = make_warehouse(spark, tmp_path, **tables)
    sharing.publish_masked_tables(warehouse, "test secret")
    sharing.publish_dashboard_extract(warehouse, str(tmp_path / "extract"))
    masked_paths = (
        get_table_path(warehouse, t)
        for t in (sharing.MASKED_ACCOUNTS, sharing.MASKED_TRADES)
    )
    for folder in (*masked_paths, tmp_path / "extract"):
        (row,) = pq.read_table(folder).to_pylist()
        assert not [
            text
            for text in (ACCOUNT_NUMBER, "Test Investor", "test secret")
            if text in str(row)
        ]


def test_extract_refresh_replaces_rows_at_same_path(spark, tmp_path):
    tables = {"trusted_accounts": [account()], "trusted_trades": [trade()]}
    warehouse = make_warehouse(spark, tmp_path, **tables)
    path = tmp_path / "extract"
    sharing.publish_dashboard_extract(warehouse, str(path))
    warehouse.replace(
        ACCOUNTS.trusted, make_df(spark, ACCOUNTS.trusted, [account(region="na ")])
    )
    sharing.publish_dashboard_extract(warehouse, str(path))

    assert collect_multiset(
        spark.read.parquet(str(path)), "transaction_id", "region"
    ) == {("TXN1", "NA"): 1}
    assert [folder.name for folder in path.glob("region=*")] == ["region=NA"]
    assert (tmp_path / "extract-retired").stat().st_mode & 0o077 == 0
    with pytest.raises(FileExistsError):
        sharing.publish_dashboard_extract(warehouse, str(tmp_path / "export"))


def test_access_filter_ignores_duplicate_grants_and_denies_by_default(spark):
    accounts_df = make_df(
        spark, ACCOUNTS.trusted, [account(region=r) for r in ("NA", "EMEA", None)]
    )
    grants_df = make_df(
        spark, GRANTS, [{"user_email": "A@test.example ", "region": "na"}] * 2
    )
    assert collect_multiset(
        visible_accounts(accounts_df, grants_df, "a@test.example"), "region"
    ) == {"NA": 1}
    assert visible_accounts(accounts_df, grants_df, "' OR true --").isEmpty()


def test_staging_preview_returns_two_complete_rows_per_feed(spark, awkward_export):
    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return value if value is None else str(value)

    tables = read_export(awkward_export)
    rows = audits.staging_preview(spark, awkward_export).collect()
    assert {row[:2] for row in rows} == {
        (feed.name, n) for feed in FEEDS for n in (1, 2)
    }
    for row in rows:
        staged = [
            {k: format_value(v) for k, v in record.items()}
            for record in tables[f"stg_{row.feed}"]
        ]
        assert json.loads(row.row_json, parse_int=str, parse_float=str) in staged


def test_column_lineage_matches_feed_definitions_and_data(spark, awkward_export):
    rows = audits.column_lineage_map(spark, awkward_export).collect()
    lineage = {(row.feed, row.column_name): row for row in rows}
    currency = lineage["accounts", "currency_code"]
    assert (currency.field_position, currency.cleansing) == (3, "bad_currency")
    assert (currency.rules, currency.on_promotion) == (
        "ACCT_CurrencyFmt",
        "cut to 3 characters",
    )

    tables = read_export(awkward_export)
    _, rejected_counts = run_sql(
        awkward_export, f"SELECT feed, column_name FROM ({CSV_REJECTS})"
    )
    _, cleansed_counts = run_sql(
        awkward_export, f"SELECT feed, column_name FROM ({CLEANSING_LINEAGE})"
    )
    for (feed, column), row in lineage.items():
        assert row.file_field == column
        assert row.rejected_lines == rejected_counts[feed, column]
        assert row.cleansed_rows == cleansed_counts[feed, column]
        assert row.staged_values == sum(
            r[column] is not None for r in tables[f"stg_{feed}"]
        )
        assert row.trusted_values == sum(
            r[column] is not None for r in tables[f"trusted_{feed}"]
        )
        assert bool(row.exception_rows) == bool(row.rules)
