"""Generate tables from small pools of edge-case values to force many kinds of key collision.

All data is synthetic and deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from feedgate.custody import FEEDS
from tests.builders import TODAY, account, action, make_exception, security, trade

# The second is exactly two weeks after the first, and the third a microsecond later.
DELIVERY_TIMES = [
    datetime(2025, 8, 1, 18),
    datetime(2025, 8, 15, 18),
    datetime(2025, 8, 15, 18, 0, 0, 1),
    datetime(2025, 9, 12),
]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
MAX_DECIMAL = Decimal("9999999999999999.99")


class ValueGenerator(random.Random):
    """Random generator of typical values with occasional edge cases."""

    def mostly(self, typical, *edge_cases, share=0.06):
        return self.choice(edge_cases) if self.random() < share else typical

    def spelling(self, *texts):
        text = self.choice(texts)
        return self.mostly(text, text.lower(), text.upper() + "  ", share=0.15)

    def key(self, prefix, digits, cardinality):
        text = f"{prefix}{self.randrange(cardinality):0{digits}d}"
        malformed = " " + text, text + "7", text[:-1], text + "\n", text + "\t"
        return self.mostly(
            self.spelling(text), None, None, "", " ", "(null)", *malformed, share=0.12
        )

    def number(self, cardinality):
        text = f"{self.randrange(cardinality):010d}"
        edge_cases = (
            None,
            "",
            text[3:],
            text[-2:],
            text + " ",
            text + "9",
            text + "\n",
            text[:-1] + "７",
        )
        return self.mostly(text, *edge_cases, 'a😀b"\\\tc', share=0.12)

    def currency(self):
        edge_cases = None, "", "US", "EURO", "XXX", " USD", "ÉUR", "USD\n"
        return self.mostly(self.spelling("USD", "EUR"), *edge_cases, share=0.1)

    def day(self):
        typical = TODAY - timedelta(self.choice([0, 7, 8, 35, 36, 200]))
        return self.mostly(typical, None, TODAY + timedelta(1), date(1500, 1, 1))

    def money(self):
        typical = Decimal(self.choice([1000, 1001, 1100, 1101])) / 100
        return self.mostly(
            typical, None, Decimal(0), Decimal("-0.01"), MAX_DECIMAL, -MAX_DECIMAL
        )

    def account(self, number):
        return account(
            number,
            investor_name=self.mostly(
                "Test Investor", None, "", 'Test "T", Investor', share=0.15
            ),
            currency_code=self.currency(),
            region=self.mostly(
                self.spelling("NA", "EMEA"), None, " ", "01", "a/b%41 é", share=0.3
            ),
            open_date=self.day(),
        )

    def security(self, security_id):
        return security(
            security_id,
            security_name=self.choice([None, "Test Ord", "test ord", "Ｔest", "😀"]),
            isin=self.mostly(
                self.spelling(f"XS{self.randrange(300):010d}"), None, "PENDING"
            ),
            cusip=self.mostly(
                f"Z{self.randrange(300):08d}", None, "N/A", " " * 9, share=0.3
            ),
        )

    def trade(self, transaction_id):
        trade_date, price = self.day(), self.money()
        return trade(
            transaction_id,
            account_number=self.number(self.choice([30, 110])),
            security_id=self.key("SEC", 8, self.choice([4, 20, 100])),
            trade_date=trade_date,
            settlement_date=self.mostly(trade_date or TODAY, None, date(2025, 1, 1)),
            quantity=self.mostly(1, None, 0, -1, 2**31 - 1),
            price=price,
            trade_amount=self.mostly(price, self.money(), share=0.3),
            status=self.mostly(
                self.spelling("Settled", "Failed", "Pending"), None, "x"
            ),
            currency_code=self.currency(),
        )

    def action(self, action_id):
        return action(
            action_id,
            security_id=self.key("SEC", 8, self.choice([2, 100])),
            action_type=self.mostly(
                self.spelling("Split"), None, "Buyback", "", share=0.1
            ),
            action_date=self.day(),
            amount=self.mostly(Decimal(1), None, Decimal(2), share=0.3),
        )


def generate_edge_case_tables(seed):
    """Generate rows for every table, keyed by table name."""
    rng = ValueGenerator(seed)
    tables = _staged(rng) | _trusted(rng) | _generate_logs(rng)
    tables["user_access"] = [
        {"user_email": email, "region": region}
        for email, region in [
            ("desk@bank.example", "NA"),
            ("DESK@bank.example ", "na "),
            ("desk@bank.example", ""),
            ("other@bank.example", "EMEA"),
            ("moon@bank.example", "MOON"),
        ]
    ]
    tables["feed_lines"] = _generate_feed_lines(rng, _staged(rng))
    return tables


def _staged(rng):
    tables = {
        "stg_accounts": [rng.account(rng.number(110)) for _ in range(90)],
        "stg_securities": [rng.security(rng.key("SEC", 8, 100)) for _ in range(90)],
        "stg_trades": [rng.trade(rng.key("TXN", 10, 900)) for _ in range(400)],
        "stg_actions": [rng.action(rng.key("ACT", 9, 100)) for _ in range(150)],
    }
    tables["stg_trades"] += [
        row | {"transaction_id": rng.key("TXN", 10, 900)}
        for row in tables["stg_trades"][:20] * 2
    ]
    for name, rows in tables.items():
        delivery_times = DELIVERY_TIMES[1:] if name == "stg_actions" else DELIVERY_TIMES
        rows[:] = [row | {"delivered_at": rng.choice(delivery_times)} for row in rows]
        rows += rng.sample(rows, 8)
    return tables


def _trusted(rng):
    tables = {
        "trusted_accounts": [rng.account(f"{i:010d}") for i in range(30)]
        + [rng.account("7")],
        "trusted_securities": [
            rng.security(rng.spelling(f"SEC{i:08d}")) for i in range(20)
        ],
        "trusted_trades": [rng.trade(rng.spelling(f"TXN{i:010d}")) for i in range(250)],
        "trusted_actions": [
            rng.action(rng.spelling(f"ACT{i:09d}")) for i in range(0, 100, 3)
        ],
    }
    for feed, valid_row in zip(
        FEEDS, [account(), security(), trade(), action()], strict=True
    ):
        for row in tables[feed.trusted.name]:
            required_columns = (field.name for field in feed.fields if field.required)
            row.update(
                {
                    name: valid_row[name]
                    for name in required_columns
                    if row[name] is None
                }
            )
    return tables


def _generate_logs(rng):
    run_times = [
        datetime(2025, 5, 17, 23, 59, 59, 999999) + timedelta(weeks=week)
        for week in range(9)
    ]
    table_names = [feed.log_name for feed in FEEDS] + ["staging.transactions_staging"]
    exceptions = [
        make_exception(
            rng.choice([rng.key("TXN", 10, 5), rng.number(3)]),
            snapshot_at=rng.choice(run_times[:3] + run_times[4:-1]),
            source_table=rng.mostly(table_names[2], *table_names, share=0.4),
            rule_id=rng.choice(["TRX_NegAmount", "TRX_AcctLen", "trx_acctlen"]),
            severity=rng.choice(["High", "Medium", "Critical"]),
            owner=rng.mostly("Trading Ops", None),
            status=rng.spelling(
                rng.mostly("Open", "Resolved", "Ignored", "Later", share=0.3)
            ),
        )
        for _ in range(500)
    ]
    scores = [
        {
            "run_at": rng.choice(run_times),
            "table_name": rng.choice(table_names[:4]),
            "rule_id": "All",
            "rule_desc": rng.choice(["All rules", "all rules"]),
            "violations_count": rng.mostly(0, 3, 5, share=0.3),
            "population_count": rng.choice([0, 0, 10, 70]),
            "violations_pct": Decimal(0),
            "pass_fail": "Pass",
        }
        for _ in range(120)
    ]
    return {"dq_exceptions": exceptions, "dq_run_log": scores}


def _format_csv_field(value):
    if value is None:
        return ""
    text = (
        f"{value.month}/{value.day}/{value.year}"
        if isinstance(value, date)
        else str(value)
    )
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text


def _generate_feed_lines(rng, staging_tables):
    lines = [
        ("prices", "prices.csv", 2, "of,no,feed"),
        ("trades", "only header.csv", 1, "a,b"),
    ]
    for feed in FEEDS:
        file_names = [
            f"{feed.name}.csv",
            f"{feed.name} 100%+é=[2].csv",
            "_late.csv",
            "",
        ]
        header = ",".join(feed.columns)
        lines += [
            (feed.name, file_names[0], 1, BOM + header + "\r"),
            (feed.name, file_names[1], 1, ""),
        ]
        for line_no, row in enumerate(staging_tables[feed.staging.name], start=2):
            line = ",".join(
                _format_csv_field(row[name]) for name in feed.columns
            ).replace("\n", "\r")
            pos = rng.randrange(len(line))
            malformed = (
                "",
                " ",
                header,
                line[:pos],
                line + ",",
                line[:pos] + '"' + line[pos:],
            )
            oversized = line[:pos] + "9" * 30 + line[pos:]
            text = rng.mostly(line, *malformed, oversized, oversized, share=0.2)
            lines.append(
                (
                    feed.name,
                    rng.choice(file_names),
                    line_no,
                    text + rng.choice(["", "\r"]),
                )
            )
    columns = "feed", "file_name", "line_no", "line"
    return [
        {"line_id": i, **dict(zip(columns, line, strict=True))}
        for i, line in enumerate(lines)
    ]
