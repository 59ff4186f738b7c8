"""Data model for declaring feeds, data quality rules and tables."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata columns added to a feed's columns during parsing, cleansing and loading.
RESERVED_COLUMNS = frozenset(
    """breaches broken_rules cause column_name delivered_at fate feed file_name is_first is_header
    is_logged is_repeated is_trusted line line_id line_no mended outcome parent part reason
    rule_bits rule_id run_at table_name today verdict""".split()
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length accepted in staging, ``stored_width``
    the length stored in the trusted layer, and ``required`` makes it non-nullable there.
    """

    name: str
    type: str = "string"
    width: int | None = None
    stored_width: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.type == "string"


DELIVERED_AT = Field("delivered_at", "timestamp_ntz")
RUN_AT = Field("run_at", "timestamp_ntz")


@dataclass(frozen=True)
class Table:
    """A table definition. ``constraints`` describes what is enforced before rows are published."""

    namespace: str
    name: str
    fields: tuple[Field, ...]
    constraints: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        ]


@dataclass(frozen=True, eq=False)
class Condition:
    """A row-level predicate, given as a SQL string or a boolean ``Column``.

    Only FALSE is a violation; NULL passes, as in a SQL CHECK constraint. The predicate may
    reference ``today``, the run's business date. ``columns`` lists the columns it validates.
    """

    holds: str | Column
    columns: tuple[str, ...] = ()

    def broken(self) -> Column:
        """Return a non-null boolean column that is true where a row violates the condition."""
        if isinstance(self.holds, str):
            return F.expr(f"({self.holds}) <=> false")
        return self.holds.eqNullSafe(False)

    def __and__(self, other: Condition) -> Condition:
        columns = tuple(dict.fromkeys(self.columns + other.columns))
        if isinstance(self.holds, str) and isinstance(other.holds, str):
            return Condition(f"({self.holds}) AND ({other.holds})", columns)
        return Condition(~self.broken() & ~other.broken(), columns)


@dataclass(frozen=True, eq=False)
class Unique:
    """Non-null values of ``column`` must be unique. Every row with a duplicated value fails."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def value(self) -> str:
        """SQL expression for the value that must be unique."""
        return self.column


@dataclass(frozen=True, eq=False)
class OneOf:
    """Non-null values of ``column`` must be in ``values``, a one-column table of any size."""

    column: str
    values: DataFrame

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


@dataclass(frozen=True, eq=False)
class Exists:
    """``column``, or its first ``width`` characters, must match a primary key in ``parent``."""

    column: str
    parent: Feed
    width: int | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def value(self) -> str:
        """SQL expression for the lookup key."""
        return f"left({self.column}, {self.width})" if self.width else self.column


@dataclass(frozen=True, eq=False)
class AgreesWithParent:
    """``condition`` must hold between a row and the ``parent`` row that ``column`` references.

    Parent columns are available as ``parent.<column>``. Rows with no matching parent pass.
    """

    column: str
    parent: Feed
    condition: Condition

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((self.column, *self.condition.columns)))


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality rule. Each violating row is logged and its key is quarantined.

    ``null_key_as`` is the placeholder logged for a null key.
    """

    id: str
    severity: str
    owner: str
    reason: str
    expects: Condition | Unique | OneOf | Exists | AgreesWithParent
    null_key_as: str | None = None


@dataclass(frozen=True, eq=False)
class Constraint:
    """A named check or foreign key constraint on a trusted table. Nulls pass both."""

    name: str
    expects: Condition | Exists


@dataclass(frozen=True, eq=False)
class Audit:
    """A data quality metric on a trusted table: orphan rows or duplicate values."""

    name: str
    expects: Exists | Unique


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema, rules and constraints of one record type. The first field is the primary key.

    ``entity``, ``score_id`` and ``score_text`` identify the feed in the logs.
    ``searched_by`` lists the common filter columns of its trusted table, and ``audits`` lists
    the metrics computed on that table after every load.
    """

    name: str
    entity: str
    score_id: str
    score_text: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()
    checks: tuple[Constraint, ...] = ()
    foreign_keys: tuple[Constraint, ...] = ()
    searched_by: tuple[str, ...] = ()
    audits: tuple[Audit, ...] = ()

    def __post_init__(self) -> None:
        rule_ids = [rule.id for rule in self.rules]
        if len(set(rule_ids)) < len(rule_ids):
            raise ValueError(f"feed {self.name} has two rules with one id")
        if not (self.fields[0].required and self.fields[0].is_text):
            raise ValueError(
                f"the first field of feed {self.name} must be required text"
            )
        for name in self.columns:
            if name in RESERVED_COLUMNS or not re.fullmatch("[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"feed {self.name} cannot have a column named {name!r}"
                )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> tuple[Field, ...]:
        """The non-key fields."""
        return self.fields[1:]

    @property
    def log_name(self) -> str:
        """The feed's ``source_table`` in the exception log and ``table_name`` in the run log."""
        return f"staging.{self.entity}_Staging"

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        """The rules that can be evaluated on a single row."""
        return tuple(rule for rule in self.rules if isinstance(rule.expects, Condition))

    @property
    def relational_rules(self) -> tuple[Rule, ...]:
        """The rules that compare a row with other rows."""
        return tuple(
            rule for rule in self.rules if not isinstance(rule.expects, Condition)
        )

    @property
    def key_rules(self) -> tuple[Rule, ...]:
        """The rules that enforce primary key uniqueness."""
        unique_rules = [rule for rule in self.rules if isinstance(rule.expects, Unique)]
        return tuple(rule for rule in unique_rules if rule.expects.column == self.key)

    @property
    def parents(self) -> tuple[Feed, ...]:
        """The feeds referenced by this feed's rules, foreign keys and audits."""
        checks = [item.expects for item in self.rules + self.foreign_keys + self.audits]
        references = [
            check for check in checks if isinstance(check, Exists | AgreesWithParent)
        ]
        return tuple({ref.parent.name: ref.parent for ref in references}.values())

    @property
    def staging(self) -> Table:
        """The staging table: typed rows as delivered, with no keys or constraints."""
        return Table("staging", f"stg_{self.name}", (*self.fields, DELIVERED_AT))

    @property
    def trusted(self) -> Table:
        """The append-only table of rows that passed every rule and constraint."""
        constraints = (
            f"PRIMARY KEY ({self.key})",
            *(f"{field.name} NOT NULL" for field in self.fields if field.required),
            *(
                f"CONSTRAINT {check.name} CHECK ({check.expects.holds})"
                for check in self.checks
            ),
            *(
                f"CONSTRAINT {fk.name} FOREIGN KEY ({fk.expects.column}) "
                f"REFERENCES {fk.expects.parent.trusted.name}"
                for fk in self.foreign_keys
            ),
        )
        return Table("trusted", f"trusted_{self.name}", self.fields, constraints)

    @property
    def held(self) -> Table:
        """The table of quarantined and rejected rows as staged, with the run time and cause."""
        fields = (*self.fields, DELIVERED_AT, RUN_AT, Field("fate"), Field("cause"))
        return Table("quarantine", f"held_{self.name}", fields)

    @property
    def dropped(self) -> Table:
        """The table of rows dropped during cleansing. ``outcome`` names the step responsible."""
        fields = (
            *self.fields,
            DELIVERED_AT,
            Field("outcome"),
            Field("mended", "boolean"),
        )
        return Table("quarantine", f"dropped_{self.name}", fields)

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def with_rules(self, rules: Iterable[Rule]) -> Feed:
        """Return a copy of the feed with only the given rules."""
        return replace(self, rules=tuple(rules))

    def add_rules(self, *rules: Rule) -> Feed:
        """Return a copy of the feed with the given rules appended."""
        return self.with_rules(self.rules + rules)

    def revise_rules(self, *rules: Rule) -> Feed:
        """Return a copy of the feed with the given rules upserted by id."""
        return self.with_rules({rule.id: rule for rule in self.rules + rules}.values())


@dataclass(frozen=True)
class Run:
    """A load run. ``at`` identifies it and timestamps its logs; ``today`` is the business date."""

    at: datetime
    today: date

    @property
    def id(self) -> str:
        return format_run_id(self.at)


def format_run_id(run_at: datetime) -> str:
    """Return the run id used to store a run's batches and record its steps."""
    return f"run {run_at}"


def parse_run_time(name: str) -> datetime | None:
    """Parse the run timestamp from a batch or step name, or return None if it has none."""
    match = re.match(r"run (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?)(:|$)", name)
    return datetime.fromisoformat(match[1]) if match else None


def resolve_load_order(feeds: Iterable[Feed]) -> list[list[Feed]]:
    """Group feeds into stages in dependency order, so each feed loads after its parents."""

    def get_depth(feed: Feed) -> int:
        return max((get_depth(parent) + 1 for parent in feed.parents), default=0)

    stages: dict[int, list[Feed]] = {}
    for feed in feeds:
        stages.setdefault(get_depth(feed), []).append(feed)
    return [stages[level] for level in sorted(stages)]
