"""Dry-run a load to preview its results without writing anything."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from feedgate.custody import FEEDS
from feedgate.model import AgreesWithParent, Feed
from feedgate.operators.cleansing import CleansingStep, kept_rows
from feedgate.operators.frames import union_all
from feedgate.operators.gate import (
    PROMOTED,
    get_load_outcomes_by_key,
    is_self_contained,
    trusted_keys_after_load,
    with_load_outcomes,
)
from feedgate.operators.joins import KEY
from feedgate.operators.rules import find_violations
from feedgate.operators.scoring import scorecard
from feedgate.sources.folder import TableSource


class Preview:
    """A dry run of loading all staged data in ``tables``, with optional cleansing first."""

    def __init__(
        self,
        tables: TableSource,
        today: date,
        feeds: Sequence[Feed] = FEEDS,
        cleansing: Mapping[str, Sequence[CleansingStep]] | None = None,
    ):
        self._tables = tables
        self._today = today
        self._feeds = {feed.name: feed for feed in feeds}
        self._cleansing = cleansing or {}
        self._staged: dict[str, DataFrame] = {}
        self._known: dict[tuple[str, bool], DataFrame] = {}

    def staged(self, feed: Feed) -> DataFrame:
        """Return the staged rows that the load would validate."""
        if feed.name not in self._staged:
            steps = self._cleansing.get(feed.name, ())
            self._staged[feed.name] = kept_rows(self._tables.read(feed.staging), steps)
        return self._staged[feed.name]

    def known(self, parent: Feed, all_columns: bool = False) -> DataFrame:
        """Return the parent rows that would be trusted when their child feeds are validated.

        Computing only their keys is much cheaper than requesting ``all_columns``.
        """
        if (parent.name, all_columns) not in self._known:
            self._known[parent.name, all_columns] = self._trusted_after_load(
                parent, all_columns
            )
        return self._known[parent.name, all_columns]

    def violations(self, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
        """Return the exceptions the load would log for a feed, with the columns in ``keep``."""
        return find_violations(
            feed, self.staged(feed), self._today, self._parents(feed), keep
        )

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's staged rows with their expected load outcome (``fate``) and ``cause``."""
        staged_df = self.staged(feed)
        trusted_df = self._tables.read(feed.trusted)
        violations_df = self.violations(feed)
        return with_load_outcomes(
            feed, staged_df, violations_df, trusted_df, self._today, self._parents(feed)
        )

    def scorecard(self, feeds: Sequence[Feed] | None = None) -> DataFrame:
        """Return the score and row counts by outcome that the load would report for each table."""
        return union_all(
            scorecard(feed, self._keys(feed)) for feed in feeds or self._feeds.values()
        )

    def _parents(self, feed: Feed) -> dict[str, DataFrame]:
        checks = [rule.expects for rule in feed.rules]
        compared_parents = {
            check.parent.name for check in checks if isinstance(check, AgreesWithParent)
        }
        return {
            parent.name: self.known(parent, parent.name in compared_parents)
            for parent in feed.parents
        }

    def _keys(self, feed: Feed) -> DataFrame:
        trusted_df = self._tables.read(feed.trusted)
        return get_load_outcomes_by_key(
            feed, self.staged(feed), trusted_df, self._today, self._parents(feed)
        )

    def _trusted_after_load(self, parent: Feed, all_columns: bool) -> DataFrame:
        trusted_df = self._tables.read(parent.trusted)
        if parent.name not in self._feeds:
            return trusted_df
        parent = self._feeds[parent.name]
        if all_columns or not is_self_contained(parent):
            promoted_df = self.rows(parent).filter(f"fate = '{PROMOTED}'")
            return trusted_df.unionByName(promoted_df.select(parent.columns))
        keys_df = trusted_keys_after_load(
            parent, self.staged(parent), trusted_df, self._today
        )
        return keys_df.withColumnRenamed(KEY, parent.key)
