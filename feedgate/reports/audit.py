"""Integrity audits for the trusted layer and control totals for reconciling staged rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import FEEDS
from feedgate.functions.numbers import sum_money
from feedgate.functions.text import fold, literal
from feedgate.model import Exists, Feed
from feedgate.operators.constraints import (
    count_failed_checks,
    count_nulls,
    count_orphans,
    count_duplicate_keys,
)
from feedgate.operators.frames import count_rows, sum_by_group, union_all
from feedgate.operators.joins import KEY, select_with_join_key
from feedgate.operators.rules import repeated_keys


def audit_layer(
    read_feed: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return a ``total`` per ``measure``: table row counts, audited orphans and duplicate keys.

    Rows with a null foreign key also count as orphans.
    """
    metrics = [
        count_rows({feed.entity: read_feed(feed) for feed in feeds}, "measure", "total")
    ]
    for feed in feeds:
        for audit in feed.audits:
            expectation = audit.expects
            measure = f"{literal(audit.name)} AS measure"
            if isinstance(expectation, Exists):
                orphans = count_orphans(
                    expectation, read_feed(feed), read_feed(expectation.parent)
                )
                metrics.append(
                    orphans.selectExpr(measure, "violations + null_rows AS total")
                )
            else:
                duplicates = repeated_keys(read_feed(feed), expectation.column)
                metrics.append(duplicates.selectExpr(measure, "count(*) AS total"))
    return union_all(metrics)


def broken_constraints(
    read_feed: Callable[[Feed], DataFrame], feeds: Sequence[Feed], today: date
) -> DataFrame:
    """Count ``violations`` per ``feed`` and trusted table ``constraint``, omitting zero counts."""
    results = []
    for feed in feeds:
        df = read_feed(feed)
        duplicates = count_duplicate_keys(feed, df)
        counts = {
            "'not_null(' || column_name || ')'": count_nulls(feed, df),
            "'primary_key'": duplicates.selectExpr("duplicate_rows AS violations"),
        }
        if feed.checks:
            counts["'check(' || check_name || ')'"] = count_failed_checks(
                feed, df, today
            )
        for foreign_key in feed.foreign_keys:
            orphans = count_orphans(
                foreign_key.expects, df, read_feed(foreign_key.expects.parent)
            )
            counts[literal(f"foreign_key({foreign_key.name})")] = orphans
        results += [
            count.selectExpr(
                f"{literal(feed.name)} AS feed", f"{name} AS constraint", "violations"
            )
            for name, count in counts.items()
        ]
    return union_all(results).filter("violations > 0")


def delivery_counts(staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows, null keys and distinct keys per ``delivered_at`` and ``feed``, zero-filled."""
    keys = union_all(
        select_with_join_key(
            df, feed.key, "delivered_at", f"{literal(feed.name)} AS feed"
        )
        for feed, df in staged.items()
    )
    counts = keys.groupBy("delivered_at", "feed").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({KEY} IS NULL) AS null_keys"),
        F.expr(f"count(DISTINCT {KEY}) AS distinct_keys"),
    )
    measures = ("row_count", "null_keys", "distinct_keys")
    all_feeds = F.explode(F.lit([feed.name for feed in staged]))
    measure_exprs = (f"if(feed = listed, {name}, 0) AS {name}" for name in measures)
    exploded = counts.withColumn("listed", all_feeds)
    zero_filled = exploded.selectExpr("delivered_at", "listed AS feed", *measure_exprs)
    return sum_by_group(zero_filled, by=["delivered_at", "feed"])


def control_totals(feed: Feed, df: DataFrame) -> DataFrame:
    """Return one row of control totals for detecting truncated, nulled or split values."""
    text_cols = [field.name for field in feed.fields if field.is_text]
    null_count = " + ".join(f"int({name} IS NULL)" for name in feed.columns)
    per_row = df.select(
        F.concat_ws("", *text_cols).alias("text"), F.expr(null_count).alias("nulls")
    )
    return per_row.selectExpr(
        "count(*) AS staged_rows",
        r"count_if(contains(text, '\n') OR contains(text, '\r')) AS multiline_rows",
        "coalesce(sum(nulls), 0) AS null_values",
        "coalesce(sum(length(text)), 0) AS text_length",
    )


def reconcile_trades(classified: DataFrame) -> DataFrame:
    """Aggregate trade count, quantity and amount per outcome (``fate``) and currency.

    The groups sum to the staged totals.
    """
    return classified.groupBy("fate", fold("currency_code").alias("currency_code")).agg(
        F.expr("count(*) AS trades"),
        F.expr("coalesce(sum(quantity), 0) AS total_quantity"),
        sum_money("trade_amount").alias("total_amount"),
    )


def find_missing_parents(
    parent: Feed,
    staged: DataFrame,
    known_parents: DataFrame,
    children: Mapping[Feed, DataFrame],
) -> DataFrame:
    """Return each referenced ``parent_id`` that is missing from ``known_parents``.

    ``blocked_<feed>`` counts the child rows that reference it. ``cause`` is ``refused`` if the
    parent was staged and ``never_sent`` otherwise.
    """
    key_dfs = [
        select_with_join_key(known_parents, parent.key, "true AS is_known"),
        select_with_join_key(staged, parent.key, "true AS was_sent"),
    ]
    for child, df in children.items():
        for expectation in (rule.expects for rule in child.rules):
            if (
                isinstance(expectation, Exists)
                and expectation.parent.name == parent.name
            ):
                key_dfs.append(
                    select_with_join_key(
                        df, expectation.value, f"{literal(child.name)} AS child"
                    )
                )
    parent_keys = (
        union_all(key_dfs).filter(F.isnotnull(KEY)).withColumnRenamed(KEY, "parent_id")
    )
    per_key = parent_keys.groupBy("parent_id").agg(
        *(
            F.expr(f"count_if(child = '{feed.name}') AS blocked_{feed.name}")
            for feed in children
        ),
        F.expr("if(bool_or(was_sent), 'refused', 'never_sent') AS cause"),
        F.expr("count(child) > 0 AND count(is_known) = 0 AS is_missing"),
    )
    return per_key.filter("is_missing").drop("is_missing")
