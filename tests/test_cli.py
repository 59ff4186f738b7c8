"""End-to-end CLI tests, from setup to shared tables. Input files and the secret are synthetic."""

import pytest

from feedgate import Feed, Field, Rule, Warehouse
from feedgate.cli import SECRET_ENV_VAR, main
from feedgate.custody import ACCOUNTS, SECURITIES, TRADES
from feedgate.functions.conditions import not_null
from feedgate.plans.sharing import MASKED_TRADES
from feedgate.sources.inbox import Inbox
from feedgate.tables import AUDIT_LOG, EXCEPTIONS, RUN_LOG, TRIAGED_LOG
from tests.builders import (
    account,
    collect_multiset,
    make_df,
    write_landing_file,
    trade,
    write_export,
)

MISSING_REGION_RULE = Rule(
    "ACCT_NoRegion", "Low", "Test Team", "Region is missing", not_null("region")
)
OWN_FEEDS = [ACCOUNTS.add_rules(MISSING_REGION_RULE)]
FEES = Feed(
    name="fees",
    entity="Fees",
    score_id="FEE_All",
    score_text="All fee rules",
    fields=(Field("fee_id", required=True), Field("cents", "int")),
    rules=(
        Rule("NoCents", "Low", "Test Team", "Amount is missing", not_null("cents")),
    ),
)
NEW_FEEDS = [FEES]
USER = "desk@test.example"
WHEN = ["--run-at", "2025-09-12T20:00", "--today", "2025-09-12"]


def test_daily_workflow_end_to_end(spark, tmp_path, capsys, monkeypatch):
    root, landing_dir, output_dir = (
        str(tmp_path / name) for name in ("warehouse", "in", "result")
    )
    trade_csv = "0000000042,SEC1,9/1/2025,9/3/2025,2,1.5,3,Settled,USD"
    write_landing_file(
        tmp_path / "in",
        ACCOUNTS,
        "a.csv",
        "header\n42,Test Investor,USD,,Chile,LATAM,\n",
    )
    write_landing_file(tmp_path / "in", SECURITIES, "s.csv", "header\nSEC1,,,,\n")
    write_landing_file(
        tmp_path / "in",
        TRADES,
        "t.csv",
        f"header\nT1,{trade_csv}\nT2,{trade_csv}\nT2,{trade_csv}\n",
    )

    main(["setup", root])
    main(["load-files", root, "--landing", landing_dir, *WHEN])
    assert "33.33" in capsys.readouterr().out

    monkeypatch.setenv(SECRET_ENV_VAR, "test secret")
    main(["grant", root, USER, "latam"])
    decisions_path = tmp_path / "decisions.csv"
    decisions_path.write_text(
        f"header\n{TRADES.log_name},TRX_DupTxnID,t2,ignored,2025-09-13T09:00:00\n"
    )
    main(["triage", root, "--decisions", str(decisions_path)])
    for command in ("repair", "share", "compact"):
        main([command, root])
    main(
        ["query", root, "region_visible_trades", "--user", USER, "--output", output_dir]
    )
    assert collect_multiset(spark.read.parquet(output_dir), "transaction_id") == {
        "T1": 1
    }

    main(["sql", root, "SELECT cause FROM held_trades WHERE transaction_id = 'T2'"])
    assert capsys.readouterr().out.count("TRX_DupTxnID") == 2

    main(["query", root, "purge_logs"])
    assert collect_multiset(Warehouse(spark, root).read(EXCEPTIONS), "status") == {
        "Ignored": 2
    }
    main(["purge-logs", root])
    warehouse = Warehouse(spark, root)
    assert (
        warehouse.read(RUN_LOG).isEmpty() and warehouse.read(MASKED_TRADES).count() == 1
    )


def test_strict_load_exits_with_error_on_rollback(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    write_landing_file(
        tmp_path / "in", ACCOUNTS, "a.csv", "header\n0000000042,,USD,,,,\n"
    )
    main(["setup", root])
    main(["stage", root, "--landing", str(tmp_path / "in")])
    with pytest.raises(SystemExit, match="rolled back"):
        main(["load", root, "--strict", *WHEN])


def test_watch_inbox_uses_custom_feeds(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    accounts_df = make_df(
        spark, ACCOUNTS.staging, [account(), account("0000000002", region=None)]
    )
    inbox.post(*inbox.pack({ACCOUNTS: accounts_df}, str(tmp_path / "outbox")))
    main(["setup", root])
    main(
        ["--feeds", f"{__name__}:OWN_FEEDS", "watch-inbox", root, "--inbox", inbox.root]
    )
    assert collect_multiset(Warehouse(spark, root).read(ACCOUNTS.held), "cause") == {
        "ACCT_NoRegion": 1
    }


def test_new_feed_supports_setup_edit_load_audit_and_triage(spark, tmp_path, capsys):
    def run_command(name, *options):
        main(["--feeds", f"{__name__}:NEW_FEEDS", name, str(tmp_path), *options])
        return Warehouse(spark, str(tmp_path))

    assert {"stg_fees", "stg_trades"} & set(run_command("setup").declarations()) == {
        "stg_fees"
    }
    run_command("edit", "fees", "--insert", "F1,", '"F,2",7')
    run_command("load", "--run-at", "2025-09-11T20:00")
    run_command("edit", "fees", "--delete", "f1", "--insert", "F1,5")
    run_command("load", *WHEN)
    warehouse = run_command("triage")

    assert collect_multiset(warehouse.read(FEES.trusted)) == {
        ("F1", 5): 1,
        ("F,2", 7): 1,
    }
    assert collect_multiset(warehouse.read(AUDIT_LOG), "measure", "total") == {
        ("Fees", 1): 1,
        ("Fees", 2): 1,
    }
    assert collect_multiset(warehouse.read(TRIAGED_LOG), "old_status", "status") == {
        ("Open", "Resolved"): 1
    }
    capsys.readouterr()
    for run_at in ("2025-09-12T08:00", "2025-09-13T08:00"):
        run_command(
            "query",
            "run_drilldown",
            "--run-at",
            run_at,
            "--feed",
            "fees",
            "--rule",
            "NoCents",
        )
    assert capsys.readouterr().out.count("[F1]") == 1


def test_setup_reports_constraint_violations_in_export(spark, tmp_path, capsys):
    invalid_trades = [trade(quantity=0, price=None)] * 2
    export_dir = write_export(tmp_path / "export", {"trusted_trades": invalid_trades})
    main(["setup", str(tmp_path / "warehouse"), "--tables", export_dir])
    stdout = capsys.readouterr().out
    violated_constraints = (
        "not_null(price)",
        "primary_key",
        "check(quantity)",
        "foreign_key(trade_account)",
    )
    assert (
        all(name in stdout for name in violated_constraints)
        and "check(price)" not in stdout
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load"], "run setup first"),
        (["query", "no_such_job"], "choose one of"),
        (["query", "region_visible_accounts"], "needs --user"),
        (["query", "mask_accounts"], SECRET_ENV_VAR),
    ],
)
def test_invalid_usage_exits_with_error_message(
    spark, tmp_path, monkeypatch, arguments, complaint
):
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=complaint):
        main([arguments[0], str(tmp_path), *arguments[1:]])
