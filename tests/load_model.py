"""Pure-Python, row-by-row reference implementation of a load, used to verify the Spark jobs."""

import re
from collections import Counter

from feedgate.custody import FEEDS
from tests.builders import TODAY

ACTION_TYPES = {"DIVIDEND", "SPLIT", "MERGER", "SPINOFF", "RIGHTSISSUE", None}
STATUSES = {"SETTLED", "FAILED", "PENDING", None}


def normalize_text(text):
    return None if text is None else text.rstrip(" ").upper()


def _is_less_than(left, right):
    return left is not None and right is not None and left < right


def _check_rule_violations(feed_name, row, is_duplicate, trusted_keys):
    account_number = row.get("account_number")
    currency = row.get("currency_code")
    invalid_account_number = account_number is not None and not re.fullmatch(
        "[0-9]{10}", account_number
    )
    invalid_currency = currency is None or not re.fullmatch(
        "[A-Za-z]{3}", currency.rstrip(" ")
    )
    unknown_security = (
        normalize_text(row.get("security_id")) not in trusted_keys["securities"]
    )
    if feed_name == "accounts":
        return [invalid_account_number, invalid_currency]
    if feed_name == "securities":
        return [row["security_id"] is None, is_duplicate]
    if feed_name == "actions":
        invalid_type = normalize_text(row["action_type"]) not in ACTION_TYPES
        return [
            _is_less_than(TODAY, row["action_date"]),
            unknown_security,
            invalid_type,
        ]
    invalid_settlement_date = row["settlement_date"] is None or _is_less_than(
        row["settlement_date"], row["trade_date"]
    )
    return [
        _is_less_than(TODAY, row["trade_date"]),
        normalize_text(row["status"]) == "SETTLED" and invalid_settlement_date,
        _is_less_than(row["trade_amount"], 0),
        _is_less_than(row["quantity"], 1),
        invalid_account_number,
        invalid_currency,
        account_number is None
        or normalize_text(account_number[:10]) not in trusted_keys["accounts"],
        unknown_security,
        is_duplicate,
    ]


def _violates_constraint(feed_name, row):
    if feed_name == "trades":
        required_values = [
            row[name] for name in ("trade_date", "quantity", "price", "trade_amount")
        ]
        return (
            None in required_values
            or row["price"] < 0
            or normalize_text(row["status"]) not in STATUSES
        )
    required_columns = {
        "accounts": ["investor_name"],
        "actions": ["action_type", "action_date"],
    }
    return any(row[name] is None for name in required_columns.get(feed_name, ()))


def compute_row_outcomes(feed, rows, trusted_keys):
    """Return the number of keys with rule violations and a (key, outcome) pair for each row."""
    keys = [normalize_text(row[feed.key]) for row in rows]
    duplicate_keys = {key for key, count in Counter(keys).items() if count > 1} - {None}
    keyed_rows = list(zip(keys, rows, strict=True))
    violating_keys = {
        k
        for k, row in keyed_rows
        if any(
            _check_rule_violations(feed.name, row, k in duplicate_keys, trusted_keys)
        )
    }

    def classify_row(key, row):
        if key is not None and key in violating_keys:
            return "quarantined"
        if key in trusted_keys[feed.name]:
            return "present"
        is_invalid = (
            key is None or key in duplicate_keys or _violates_constraint(feed.name, row)
        )
        return "rejected" if is_invalid else "promoted"

    null_placeholder = (
        {"(NULL)"} if feed.name == "securities" and None in violating_keys else set()
    )
    return len(violating_keys - {None} | null_placeholder), [
        (key, classify_row(key, row)) for key, row in keyed_rows
    ]


def simulate_strict_loads(tables):
    """Return the expected report from loading each delivery in order with strict constraints."""
    trusted_keys = {
        feed.name: {normalize_text(r[feed.key]) for r in tables[feed.trusted.name]}
        for feed in FEEDS
    }
    delivery_times = {
        row["delivered_at"] for feed in FEEDS for row in tables[feed.staging.name]
    }
    report = []
    for delivered_at in sorted(delivery_times):
        for feed_group in (FEEDS[:1], FEEDS[1:2], FEEDS[2:]):
            results_by_feed = {}
            for feed in feed_group:
                rows = [
                    row
                    for row in tables[feed.staging.name]
                    if row["delivered_at"] == delivered_at
                ]
                results_by_feed[feed] = compute_row_outcomes(feed, rows, trusted_keys)
            should_roll_back = any(
                outcome == "rejected" and (key is not None or len(feed_group) > 1)
                for _, row_outcomes in results_by_feed.values()
                for key, outcome in row_outcomes
            )
            for feed, (violation_count, row_outcomes) in results_by_feed.items():
                promoted_keys = (
                    set()
                    if should_roll_back
                    else {key for key, outcome in row_outcomes if outcome == "promoted"}
                )
                trusted_keys[feed.name] |= promoted_keys
                dq_status = (
                    "N/A" if not row_outcomes else "Fail" if violation_count else "Pass"
                )
                load_outcome = "rolled_back" if should_roll_back else "committed"
                score = len(row_outcomes), violation_count, dq_status
                report.append(
                    (
                        delivered_at,
                        feed.log_name,
                        *score,
                        load_outcome,
                        len(promoted_keys),
                    )
                )
    return report
