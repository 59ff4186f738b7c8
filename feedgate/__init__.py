"""Data quality gates and governance for tabular feeds, on Spark."""

from feedgate.model import (
    AgreesWithParent,
    Audit,
    Condition,
    Constraint,
    Exists,
    Feed,
    Field,
    OneOf,
    Rule,
    Run,
    Unique,
)
from feedgate.plans.intake import load_files, reload_staging
from feedgate.plans.preview import Preview
from feedgate.runtime import build_session
from feedgate.sources.landing import Landing
from feedgate.sources.warehouse import Warehouse

__all__ = [
    "AgreesWithParent",
    "Audit",
    "Condition",
    "Constraint",
    "Exists",
    "Feed",
    "Field",
    "Landing",
    "OneOf",
    "Preview",
    "Rule",
    "Run",
    "Unique",
    "Warehouse",
    "build_session",
    "load_files",
    "reload_staging",
]
