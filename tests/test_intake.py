"""Tests for CSV ingestion. Input lines are synthetic, and many are deliberately malformed."""

import random
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from feedgate import Landing, load_files, reload_staging
from feedgate.custody import ACCOUNTS, FEEDS, SECURITIES, TRADES
from feedgate.operators.parsing import parse_lines
from feedgate.plans.cleanse import export_cleansed_feeds
from feedgate.plans.lineage import load_with_lineage, get_record_source
from feedgate.sources import landing as landing_module
from feedgate.tables import AUDIT_LOG, FEED_LINES, REJECTED_LINES, SKIPPED_FILES
from tests.awkward import BOM
from tests.builders import (
    RUN,
    account,
    collect_multiset,
    make_df,
    write_landing_file,
    security,
    trade,
    make_warehouse,
)

TEXTS = [
    "",
    '""',
    "NA",
    " a ",
    '"a,b"',
    '"a""b"',
    '""""',
    "é" * 10,
    "😀" * 20,
    "x" * 21,
    "a\rb",
]
DATES = [
    "",
    "9/4/2025",
    '"09/04/2025"',
    "2/29/2024",
    "1/1/0001",
    "10/10/1582",
    "12/31/9999",
]
INTEGERS = ["", "0", "-0", "007", "2147483647", "-2147483648", "0" * 40 + "1"]
AMOUNTS = [
    "",
    "1",
    "1.005",
    "-1.005",
    "1.00499",
    "9999999999999999.99",
    "0" * 50 + "1." + "9" * 50,
]
MALFORMED_VALUES = [
    *('"', 'a"b', '"a"b', ' "a"', '"a', "a,b", '"""', '"' + "y" * 5000 + '"'),
    *(
        "2/29/2025",
        "13/1/2025",
        "9/4/25",
        "2025-09-04",
        "9/4/2025 ",
        "1/1/0000",
        "９/4/2025",
    ),
    *(
        "+1",
        "1.",
        ".5",
        "1e3",
        " 1",
        "1.0",
        "2147483648",
        "9999999999999999.995",
        "NaN",
        "-",
    ),
]


def reference_split_line(line):
    fields, state, text = [], "start", ""
    for char in line + ",":
        if state == "quoted":
            state, text = ("closed", text) if char == '"' else (state, text + char)
        elif char == ",":
            fields = [*fields, text or None]
            state = "start"
            text = ""
        elif char == '"' and state != "bare":
            state, text = "quoted", text + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, text = "bare", text + char
    return fields if state == "start" else None


def reference_cast_field(field, text):
    patterns = {"date": r"\d\d?/\d\d?/\d{4}", "int": r"-?\d+"}
    if text is None or field.is_text:
        return text
    if not re.fullmatch(patterns.get(field.type, r"-?\d+(\.\d+)?"), text, re.ASCII):
        raise ValueError(text)
    if field.type == "date":
        month, day, year = map(int, text.split("/"))
        return date(year, month, day)
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    if not (-(2**31) <= value < 2**31 if field.type == "int" else abs(value) < 10**16):
        raise ValueError(text)
    return value


def reference_parse_line(feed, line):
    raw_values = reference_split_line(line.removesuffix("\r"))
    values = []
    if raw_values is None or len(raw_values) != len(feed.fields):
        return "malformed", None
    for field, text in zip(feed.fields, raw_values, strict=True):
        try:
            values.append(reference_cast_field(field, text))
        except ValueError:
            return "bad_value", field.name
    for field, text in zip(feed.fields, raw_values, strict=True):
        if field.width and len(text or "") > field.width:
            return "too_wide", field.name
    return tuple(values)


def test_parser_matches_reference_implementation(spark):
    rng = random.Random(7)
    values_by_type = {"string": TEXTS, "date": DATES, "int": INTEGERS}

    def sample_value(field):
        return rng.choice(
            MALFORMED_VALUES
            if rng.random() < 0.07
            else values_by_type.get(field.type, AMOUNTS)
        )

    lines = [
        ",".join(map(sample_value, TRADES.fields)) + rng.choice(["", "\r"])
        for _ in range(4000)
    ]
    lines_df = make_df(spark, FEED_LINES, [{"line": line} for line in lines])
    parsed = parse_lines(
        TRADES, lines_df.selectExpr("line", "false AS is_header")
    ).collect()

    assert min(Counter(row.reason for row in parsed).values()) > 200
    for row in parsed:
        actual = (row.reason, row.column_name) if row.reason else row[1:11]
        assert actual == reference_parse_line(TRADES, row.line), row.line


def test_files_load_regardless_of_bom_and_line_endings(spark, warehouse, tmp_path):
    line = '0000000001,"Investor, ""Test""",USD,,Canada,NA,1/2/2020'
    write_landing_file(
        tmp_path / "in", ACCOUNTS, "a b+%.csv", f"{BOM}Header\r\n{line}\r\n\r\n \r\n"
    )
    write_landing_file(
        tmp_path / "in", ACCOUNTS, "b.csv", f"\n{line}".encode() + b"\n1,\xff,,,,,"
    )
    for _ in range(2):
        reload_staging(
            warehouse, Landing(spark, str(tmp_path / "in")), RUN.at, [ACCOUNTS, TRADES]
        )

    expected = (
        "0000000001",
        'Investor, "Test"',
        "USD",
        None,
        "Canada",
        "NA",
        date(2020, 1, 2),
        RUN.at,
    )
    assert collect_multiset(warehouse.read(ACCOUNTS.staging)) == {expected: 2}
    rejected = collect_multiset(warehouse.read(REJECTED_LINES), "file_name", "reason")
    assert rejected == {("a b+%.csv", "malformed"): 1, ("b.csv", "malformed"): 1}


def test_missing_landing_folder_raises_instead_of_truncating_staging(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        reload_staging(warehouse, Landing(spark, str(tmp_path / "mistyped")), RUN.at)


def test_only_first_line_of_split_file_is_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_module, "MAX_SPLIT_BYTES", 1000)
    write_landing_file(
        tmp_path, SECURITIES, "long.csv", "\n".join(f"line {n}" for n in range(1000))
    )
    for name in "abc":
        write_landing_file(tmp_path, SECURITIES, f"{name}.csv", "line 0\nline 0\n")
    lines_df = Landing(spark, str(tmp_path)).lines(SECURITIES)

    assert lines_df.rdd.getNumPartitions() > 8
    assert collect_multiset(lines_df.filter("is_header"), "line") == {"line 0": 4}
    assert lines_df.filter("NOT is_header").count() == 999 + 3


def test_large_archived_file_is_restored_as_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_module, "MAX_PART_LINES", 10)
    file_metadata = {"feed": "trades", "file_name": "t:1.csv"}
    archive = [
        file_metadata | {"line_no": n, "line": f"line {n}"} for n in range(1, 36)
    ]
    landing = Landing(spark, str(tmp_path / "restored"))
    landing.restore(make_df(spark, FEED_LINES, archive[::-1]), FEEDS)

    assert len(list(tmp_path.rglob("*.txt"))) == 4
    data_lines = collect_multiset(
        landing.lines(TRADES).filter("NOT is_header"), "file_name", "line"
    )
    assert data_lines == Counter(("t:1.csv", row["line"]) for row in archive[1:])


def test_cleansed_files_round_trip(spark, tmp_path):
    valid_account = account(
        "0000000042", investor_name=' A, "B" \\', region="NA", country=None
    )
    staged = [valid_account | {"account_number": "42"}, account(currency_code="XXX")]
    warehouse = make_warehouse(
        spark, tmp_path, stg_accounts=staged, stg_trades=[trade(status=None)]
    )
    trades = collect_multiset(warehouse.read(TRADES.staging), *TRADES.columns)
    landing = Landing(spark, str(tmp_path / "cleansed"))
    export_cleansed_feeds(warehouse, landing, [ACCOUNTS, TRADES])
    reload_staging(warehouse, landing, RUN.at, [ACCOUNTS, TRADES])

    accounts = collect_multiset(warehouse.read(ACCOUNTS.staging), *ACCOUNTS.columns)
    assert accounts == {tuple(valid_account[name] for name in ACCOUNTS.columns): 1}
    assert collect_multiset(warehouse.read(TRADES.staging), *TRADES.columns) == trades
    assert collect_multiset(warehouse.read(ACCOUNTS.dropped), "outcome") == {
        "bad_currency": 1
    }


def test_multiline_values_round_trip(spark, tmp_path):
    texts = [
        "a\nb",
        "a\r\nb",
        "\r",
        "\n\n",
        '"\n"',
        "x\r",
        "#x",
        "\x00",
        "\\",
        BOM,
        "true",
        ",\n,",
    ]
    rows = [security(text, security_name=text * 40, cusip=text) for text in texts] * 300
    warehouse = make_warehouse(
        spark, tmp_path, stg_securities=[*rows, {"delivered_at": RUN.at}]
    )
    expected = collect_multiset(warehouse.read(SECURITIES.staging), *SECURITIES.columns)
    landing = Landing(spark, str(tmp_path / "cleansed"), multiline=True)
    export_cleansed_feeds(warehouse, landing, [SECURITIES])
    write_landing_file(
        tmp_path / "cleansed",
        SECURITIES,
        "bad.csv",
        'header\r\nstr"ay,,,,\r\ntrue\n"open,,,,',
    )
    reload_staging(warehouse, landing, RUN.at, [SECURITIES])

    assert (
        collect_multiset(warehouse.read(SECURITIES.staging), *SECURITIES.columns)
        == expected
    )
    assert collect_multiset(warehouse.read(REJECTED_LINES), "reason") == {
        "malformed": 3
    }


def test_hidden_files_skipped_by_spark_are_logged(spark, warehouse, tmp_path, caplog):
    for name in ("_late.csv", ".draft.csv", "_SUCCESS", "read.csv"):
        write_landing_file(tmp_path / "in", SECURITIES, name, "header\nA,,,,\n")
    (tmp_path / "in" / "feed=securities" / "file=long.csv").mkdir()
    write_landing_file(
        tmp_path / "in", SECURITIES, "file=long.csv/_2.csv", "header\nA,,,,\n"
    )
    reload_staging(
        warehouse, Landing(spark, str(tmp_path / "in")), RUN.at, [SECURITIES, TRADES]
    )

    paths = collect_multiset(warehouse.read(SKIPPED_FILES), "path")
    assert {path.rpartition("/")[2] for path in paths} == {
        ".draft.csv",
        "_2.csv",
        "_late.csv",
    }
    assert (
        warehouse.read(SECURITIES.staging).count() == 1
        and "3 files are skipped" in caplog.text
    )


def test_lineage_traces_trusted_row_to_source_line(spark, warehouse):
    lines = ["header", "42,Test,USD,,,,", "43,Test,XXX,,,,", "cut"]
    file_metadata = {"feed": "accounts", "file_name": "a.csv"}
    rows = [
        file_metadata | {"line_id": -n, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    for _ in range(2):
        lineage_df = load_with_lineage(
            warehouse, make_df(spark, FEED_LINES, rows), RUN, [ACCOUNTS]
        )
    assert collect_multiset(lineage_df, "line_no", "stage", "outcome", "row_key") == {
        (2, "load", "promoted", "0000000042"): 1,
        (3, "cleansing", "bad_currency", "0000000043"): 1,
        (4, "parsing", "malformed", None): 1,
    }
    assert collect_multiset(get_record_source(warehouse, ACCOUNTS, "0000000042 ")) == {
        (RUN.at, -2, "a.csv", 2): 1
    }


def test_file_load_audits_trusted_layer_and_is_idempotent(spark, tmp_path, caplog):
    warehouse = make_warehouse(spark, tmp_path, trusted_trades=[trade()])
    write_landing_file(
        tmp_path / "in",
        ACCOUNTS,
        "a.csv",
        "header\n1,Test,USD,,,,\n2,Test,XXX,,,,\ncut\n",
    )
    landing = Landing(spark, str(tmp_path / "in"))
    first_report = collect_multiset(load_files(warehouse, landing, RUN))
    rerun_df = load_files(warehouse, landing, RUN)

    assert collect_multiset(rerun_df) == first_report
    counts = collect_multiset(
        rerun_df, "data_lines", "parse_rejects", "cleansed_away", "promoted"
    )
    assert counts == {(3, 1, 1, 1): 1, (0, 0, 0, 0): 3}
    audit = collect_multiset(warehouse.read(AUDIT_LOG), "measure", "total")
    assert audit["Bad_Account_FK", 0] == audit["Bad_Security_FK", 1] == 1
    assert "Bad_Security_FK = 1" in caplog.text
