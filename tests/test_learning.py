"""Tests for models and estimates, evaluated on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from feedgate.custody import ACCOUNTS, SECURITIES, TRADES
from feedgate.learning.anomalies import score_trades
from feedgate.learning.risks import predict_ignore_risk, predict_settlement_risk
from feedgate.learning.suggestions import evaluate_suggestions
from feedgate.queries import insights
from feedgate.queries.insights import TRAINING_CUTOFF
from feedgate.tables import EXCEPTIONS
from tests.builders import (
    TODAY,
    account,
    collect_multiset,
    make_exception,
    make_df,
    read_export,
    trade,
    make_warehouse,
)
from tests.load_model import normalize_text


def roc_auc(predictions):
    negatives = sorted(score for score, label in predictions if not label)
    positives = [score for score, label in predictions if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def group_rate_baseline_auc(samples):
    """Return the holdout AUC of a baseline that predicts each group's training positive rate.

    Each sample is an (is_train, group, label) tuple.
    """
    train_labels = defaultdict(list)
    for is_train, group, label in samples:
        for key in {group, None} if is_train else ():
            train_labels[key].append(label)
    rates = {group: sum(labels) / len(labels) for group, labels in train_labels.items()}
    return roc_auc(
        [(rates.get(g, rates[None]), y) for is_train, g, y in samples if not is_train]
    )


def test_settlement_model_beats_country_failure_rate_baseline(spark, sample_data):
    tables = read_export(sample_data / "sf0.01", ACCOUNTS.trusted, TRADES.trusted)
    countries = {
        normalize_text(a["account_number"]): normalize_text(a["country"])
        for a in tables["trusted_accounts"]
    }
    samples = [
        (
            t["trade_date"] < TRAINING_CUTOFF,
            countries[t["account_number"]],
            status == "FAILED",
        )
        for t in tables["trusted_trades"]
        if (status := normalize_text(t["status"])) in ("SETTLED", "FAILED")
    ]
    predictions = insights.settlement_failure_model(
        spark, sample_data / "sf0.01"
    ).collect()
    assert len(predictions) == sum(not is_train for is_train, _, _ in samples)
    assert roc_auc(
        [(row.p_failed, row.failed) for row in predictions]
    ) > group_rate_baseline_auc(samples)


def test_settlement_model_recovers_failure_rates_and_scores_orphan_trades(spark):
    rng = random.Random(13)
    failure_rates = {"SAFE": 0.05, "RISKY": 0.4}

    def make_trade(trade_id, market, trade_date):
        status = (
            "failed " if rng.random() < failure_rates.get(market, 0.5) else "Settled"
        )
        return trade(
            trade_id,
            account_number=market.lower(),
            trade_date=trade_date,
            status=status,
        )

    train_rows = [
        make_trade("past", market, date(2025, 5, 31))
        for market in failure_rates
        for _ in range(2000)
    ]
    holdout_rows = [
        make_trade(market, market, TRAINING_CUTOFF)
        for market in [*failure_rates, "BLANK", "ORPHAN"] * 20
    ]
    unlabeled_rows = [trade("pending", status="Pending"), trade("unknown", status=None)]
    accounts = [account(name, country=name) for name in failure_rates] + [
        account("BLANK", country=None)
    ]
    predictions_df = predict_settlement_risk(
        make_df(spark, TRADES.trusted, train_rows + holdout_rows + unlabeled_rows),
        make_df(spark, ACCOUNTS.trusted, accounts),
        make_df(spark, SECURITIES.trusted),
        TRAINING_CUTOFF,
    )

    prediction_counts = collect_multiset(predictions_df, "transaction_id", "p_failed")
    assert list(prediction_counts.values()) == [20] * 4
    p_failed = dict(prediction_counts.keys())
    assert all(
        p_failed[market] == pytest.approx(failure_rates[market], abs=0.03)
        for market in failure_rates
    )
    assert all(
        p_failed["SAFE"] < p_failed[market] < p_failed["RISKY"]
        for market in ("BLANK", "ORPHAN")
    )


def test_outcome_model_beats_rule_ignore_rate_baseline(spark, sample_data):
    log = read_export(sample_data / "sf0.1", EXCEPTIONS)["dq_exceptions"]
    samples = [
        (
            row["snapshot_at"].date() < TRAINING_CUTOFF,
            row["rule_id"],
            status == "IGNORED",
        )
        for row in log
        if (status := normalize_text(row["status"])) in ("IGNORED", "RESOLVED")
    ]
    predictions = insights.exception_outcome_model(
        spark, sample_data / "sf0.1"
    ).collect()
    labeled_scores = [
        (row.p_ignored, row.ignored) for row in predictions if row.ignored is not None
    ]
    assert len(predictions) == sum(
        row["snapshot_at"].date() >= TRAINING_CUTOFF for row in log
    )
    assert roc_auc(labeled_scores) > group_rate_baseline_auc(samples)


@pytest.mark.parametrize(
    "outcomes", [[], ["Ignored"], ["Ignored", "Resolved", "Resolved"]]
)
def test_outcome_model_scores_every_holdout_row_without_label_leakage(spark, outcomes):
    train_rows = [
        make_exception(snapshot_at=datetime(2025, 1, 1), status=status)
        for status in outcomes
    ]
    holdout_rows = [
        make_exception(status, status=status)
        for status in ("Open", "Ignored", "Resolved")
    ]
    log_df = make_df(
        spark,
        EXCEPTIONS,
        [*train_rows, *holdout_rows, make_exception(None, rule_id="unseen")],
    )
    p_ignored = {
        row.pk_1: row.p_ignored
        for row in predict_ignore_risk(log_df, TRAINING_CUTOFF).collect()
    }
    assert p_ignored["Open"] == p_ignored["Ignored"] == p_ignored["Resolved"]
    assert len(p_ignored) == 4 and all(0 < p < 1 for p in p_ignored.values())


def test_injected_anomalies_score_above_all_normal_trades(spark):
    rng = random.Random(11)

    def make_trade(trade_id, price_factor=1, size_factor=1, amount_factor=1):
        base_price = rng.choice([1, 30, 900])
        base_quantity = rng.choice([10, 5000])
        price = Decimal(int(100 * base_price * rng.gauss(1, 0.03))) / 100 * price_factor
        quantity = int(base_quantity * rng.lognormvariate(0, 0.3)) * size_factor
        keys = {
            "security_id": f"SEC{base_price}",
            "account_number": f"{base_quantity:010d}",
        }
        amount = price * quantity * amount_factor
        return trade(
            trade_id, price=price, quantity=quantity, trade_amount=amount, **keys
        )

    history = [make_trade("past") for _ in range(600)] + [
        make_trade("error", 100) for _ in range(12)
    ]
    anomalies = [
        make_trade("price", 100),
        make_trade("size", 1, 100),
        make_trade("amount", 1, 1, 2),
    ]
    invalid_rows = [make_trade("caught", 1, 1, -1) for _ in range(20)] + [
        make_trade("caught", -1000)
    ]
    null_row = dict.fromkeys(TRADES.columns)
    staged = [
        *anomalies,
        *invalid_rows,
        *(make_trade("fine") for _ in range(300)),
        null_row,
        trade("newcomer"),
    ]
    trusted_df = make_df(spark, TRADES.trusted, history)
    scored_df = score_trades(make_df(spark, TRADES.staging, staged), trusted_df, TODAY)
    ranked = sorted(scored_df.collect(), key=lambda row: -row.anomaly_score)

    assert len(ranked) == len(staged)
    assert all(row.main_signal == row.transaction_id for row in ranked[:3])
    assert {row.transaction_id for row in ranked if row.already_caught} == {
        "caught",
        None,
    }
    assert (ranked[-1].anomaly_score, ranked[-1].main_signal) == (0, None)


def test_suggested_rules_pass_trusted_rows_and_flag_invalid_staged_rows(
    spark, tmp_path
):
    def make_trade(index, **overrides):
        status = None if index == 5 else ["Settled", "failed "][index % 2]
        return trade(f"TXN{index:05d}", status=status, quantity=index + 1) | overrides

    staged = [
        make_trade(1, transaction_id="TX-1"),
        make_trade(2, status="Lost"),
        make_trade(3, quantity=10**6),
        make_trade(4, account_number="0000000002"),
        make_trade(4, price=None),
    ]
    tables = {
        "trusted_accounts": [account()],
        "trusted_trades": [make_trade(n) for n in range(300)],
    }
    warehouse = make_warehouse(spark, tmp_path, stg_trades=staged, **tables)
    report = evaluate_suggestions(warehouse, [ACCOUNTS, TRADES], TODAY).collect()

    assert all(row.trusted_violations == 0 for row in report)
    violation_counts = Counter(
        {(row.column_name, row.kind): row.staged_violations for row in report}
    )
    assert ("status", "required") not in violation_counts
    assert not [row for row in report if account()["account_number"] in row.rule]
    assert +violation_counts == {
        ("transaction_id", "format"): 1,
        ("transaction_id", "key"): 2,
        ("status", "domain"): 1,
        ("quantity", "range"): 1,
        ("account_number", "foreign_key"): 1,
        ("price", "required"): 1,
    }


def test_suggestions_handle_high_cardinality_outliers_and_future_dates(spark, tmp_path):
    def make_trade(index, **overrides):
        settlement_date = trade()["trade_date"] + timedelta(days=index % 4)
        code = f"C{index % 200}"
        return (
            trade(
                f"TXN{index:05d}",
                status=code,
                settlement_date=settlement_date,
                price=None,
            )
            | overrides
        )

    trusted = [make_trade(n) for n in range(2_000)] + [
        make_trade(0, transaction_id="ZZ")
    ]
    staged = [
        make_trade(1, transaction_id="TXN1", status="C200"),
        make_trade(2, trade_date=TODAY, settlement_date=TODAY + timedelta(days=3)),
        make_trade(3, settlement_date=TODAY),
    ]
    tables = {
        "trusted_accounts": [account()],
        "trusted_trades": trusted,
        "stg_trades": staged,
    }
    report_df = evaluate_suggestions(
        make_warehouse(spark, tmp_path, **tables), [ACCOUNTS, TRADES], TODAY
    )
    suggestions = {
        (row.feed, row.column_name, row.kind): row for row in report_df.collect()
    }

    assert all(row.holds for row in suggestions.values())
    assert {
        key[1:]: row.staged_violations
        for key, row in suggestions.items()
        if row.staged_pct
    } == {
        ("transaction_id", "format"): 1,
        ("status", "domain"): 1,
        ("settlement_date", "lag"): 1,
    }
    support_counts = {key[:2]: row.support for key, row in suggestions.items()}
    assert set(support_counts) == {
        (f.name, name) for f in (ACCOUNTS, TRADES) for name in f.columns
    }
    assert (
        support_counts["accounts", "country"],
        support_counts["trades", "price"],
    ) == (1, 0)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, sample_data, awkward_export
):
    for folder in (sample_data / "sf0.1", awkward_export):
        amounts = defaultdict(list)
        for row in read_export(folder, TRADES.staging)["stg_trades"]:
            if row["trade_amount"] is not None:
                amounts[normalize_text(row["currency_code"])].append(
                    row["trade_amount"]
                )
        estimates = insights.approx_amount_quantiles(spark, folder).collect()

        assert len(estimates) == 5 * len(amounts)
        for row in estimates:
            values = sorted(amounts[row.currency_code])
            lower_rank = bisect_left(values, row.amount)
            upper_rank = bisect_right(values, row.amount)
            assert row.trades == len(values) and lower_rank < upper_rank
            target_rank = len(values) * row.percentile / 100
            tolerance = len(values) * 0.003
            assert lower_rank - tolerance <= target_rank <= upper_rank + tolerance
