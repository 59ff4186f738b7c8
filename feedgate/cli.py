"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from feedgate.custody import CLEANSING_STEPS, FEEDS, PII_MASKS
from feedgate.model import Feed, Run
from feedgate.operators.frames import create_inline_table, count_rows
from feedgate.plans import maintenance, repair, sharing, stewardship
from feedgate.plans.intake import load_files, reload_staging
from feedgate.plans.load import Load, load_deliveries
from feedgate.queries import (
    audits,
    cleansing,
    governance,
    insights,
    intake,
    loading,
    logs,
    rules,
    streams,
    upkeep,
)
from feedgate.reports.audit import broken_constraints
from feedgate.reports.runs import load_report
from feedgate.runtime import build_session
from feedgate.sources.exception_log import Request
from feedgate.sources.folder import TableFolder
from feedgate.sources.inbox import Inbox
from feedgate.sources.landing import Landing
from feedgate.sources.warehouse import Warehouse
from feedgate.steps import ROLLED_BACK
from feedgate.streaming import monitors
from feedgate.streaming.loads import start_csv_intake, start_incremental_load
from feedgate.streaming.sink import await_all
from feedgate.tables import DECISIONS, GRANTS, core_tables

SECRET_ENV_VAR = "FEEDGATE_MASKING_SECRET"

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_OPTIONS = {
    "--tables": {"help": "an export whose <table>.parquet files become the first rows"},
    "--landing": {"required": True, "help": "the folder that holds feed=<name>/*.csv"},
    "--multiline": {"action": "store_true", "help": "let quoted values span lines"},
    "--inbox": {"required": True, "help": "the folder that deliveries are moved into"},
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "the run's time, now by default; repeat it to restart or look into a run",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the business date; later dates are future",
    },
    "--strict": {
        "action": "store_true",
        "help": "roll back a write that breaks a constraint",
    },
    "--details": {"action": "store_true", "help": "log the offending values, masked"},
    "--cleanse": {
        "action": "store_true",
        "help": "cleanse the rows before staging them",
    },
    "--interval": {
        "help": "keep running with a pause such as '5 minutes'; else catch up and stop"
    },
    "--decisions": {"help": f"a CSV file of decisions: {', '.join(DECISIONS.columns)}"},
    "--user": {"help": "the e-mail address whose regions to show"},
    "--output": {"help": "a new folder for the whole result as Parquet"},
    "--extract": {
        "help": "where dashboards read their extract; by default in the warehouse"
    },
    "--delete": {
        "nargs": "+",
        "default": [],
        "metavar": "KEY",
        "help": "keys to delete",
    },
    "--insert": {
        "nargs": "+",
        "default": [],
        "metavar": "ROW",
        "help": "CSV rows, with ISO dates",
    },
    "--feed": {"help": "report only on this feed's exceptions"},
    "--rule": {"help": "report only on this rule's exceptions"},
    "feed": {"help": "the name of a feed, such as trades"},
    "email": {"help": "the user's e-mail address"},
    "region": {"help": "the region whose accounts they may see"},
    "select": {"help": "a SELECT statement"},
    "name": {"help": "the name of a function in feedgate.queries"},
}


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`feedgate.queries`, keyed by name."""
    modules = (
        loading,
        intake,
        rules,
        cleansing,
        upkeep,
        audits,
        logs,
        governance,
        streams,
        insights,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _setup(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Create missing tables and report constraint violations in imported trusted rows."""
    maintenance.set_up(warehouse, args.feeds)
    if not args.tables:
        return None
    export = TableFolder(warehouse.spark, args.tables)
    exported_tables = [table for table in core_tables(args.feeds) if export.has(table)]
    if not exported_tables:
        raise SystemExit(f"there are no tables in {args.tables}")
    warehouse.attach({table: export.folders(table) for table in exported_tables})
    maintenance.file_log_by_run(warehouse)
    today = args.today or date.today()
    return broken_constraints(
        lambda feed: warehouse.read(feed.trusted), args.feeds, today
    )


def _stage(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Overwrite the staging tables with the rows from the CSV files."""
    landing = Landing(warehouse.spark, args.landing, args.multiline)
    reload_staging(
        warehouse,
        landing,
        _create_run(args).at,
        args.feeds,
        CLEANSING_STEPS if args.cleanse else {},
    )
    staged_dfs = {feed.name: warehouse.read(feed.staging) for feed in args.feeds}
    return count_rows(staged_dfs, "feed", "rows")


def _edit(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Delete a feed's staged rows by key, then insert new rows."""
    spark, feed = warehouse.spark, _get_feed(args)
    rows = [[value or None for value in row] for row in csv.reader(args.insert)]
    if any(len(row) != len(feed.fields) for row in rows):
        raise SystemExit(
            f"a row of {feed.name} has the values {', '.join(feed.columns)}"
        )
    run_at = _create_run(args).at
    inserts_df = maintenance.hand_written_rows(
        spark, feed.staging, [[*row, run_at] for row in rows]
    )
    delete_keys_df = create_inline_table(
        spark, [feed.key], [[key] for key in args.delete]
    )
    maintenance.edit_staging(warehouse, feed, delete_keys_df, inserts_df)
    return count_rows({feed.name: warehouse.read(feed.staging)}, "feed", "rows")


def _repair(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Repair staged ids that have exactly one candidate correction."""
    repair.repair_staging(warehouse)
    return warehouse.read(repair.REPAIRS).groupBy("feed", "column_name").count()


def _load(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Validate all staged rows in a single run and promote the valid ones."""
    run = _create_run(args)
    masks = PII_MASKS if args.details else None
    Load(warehouse, run, args.feeds, strict=args.strict, masks=masks).execute()
    return load_report(warehouse, [run.at], args.feeds)


def _load_deliveries(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load each staged delivery as a separate run."""
    run_timestamps = load_deliveries(
        warehouse, args.today or date.today(), args.feeds, args.strict
    )
    return load_report(warehouse, run_timestamps, args.feeds)


def _load_files(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Read, cleanse, stage, load and audit a delivery of CSV files."""
    landing = Landing(warehouse.spark, args.landing, args.multiline)
    return load_files(
        warehouse, landing, _create_run(args), args.feeds, strict=args.strict
    )


def _watch_landing(warehouse: Warehouse, args: Arguments) -> None:
    """Stage each new CSV file once."""
    landing = Landing(warehouse.spark, args.landing, args.multiline)
    await_all(start_csv_intake(warehouse, landing, args.feeds, args.interval))


def _watch_inbox(warehouse: Warehouse, args: Arguments) -> None:
    """Load each new delivery and update the trade monitors."""
    inbox = Inbox(warehouse.spark, args.inbox)
    interval = args.interval
    await_all(
        [
            start_incremental_load(warehouse, inbox, args.today, args.feeds, interval),
            monitors.start_daily_quality(
                warehouse, inbox, args.today, interval=interval
            ),
            monitors.start_duplicate_alerts(warehouse, inbox, interval=interval),
            monitors.start_account_matching(warehouse, inbox, interval=interval),
        ]
    )


def _triage(warehouse: Warehouse, args: Arguments) -> None:
    """Close exceptions that have a steward decision or whose key is now in the trusted layer."""
    reader = warehouse.spark.read.schema(DECISIONS.schema).options(
        header=True, mode="FAILFAST"
    )
    decisions_df = reader.csv(args.decisions) if args.decisions else None
    stewardship.triage_log(warehouse, decisions_df, args.feeds)


def _retry(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Retry quarantined rows whose missing account or security has since arrived."""
    run = _create_run(args)
    stewardship.retry_quarantined_rows(warehouse, run, args.feeds)
    return load_report(warehouse, [run.at], args.feeds)


def _grant(warehouse: Warehouse, args: Arguments) -> None:
    """Grant a user access to a region."""
    grant_df = maintenance.hand_written_rows(
        warehouse.spark, GRANTS, [(args.email, args.region)]
    )
    warehouse.append(GRANTS, grant_df)


def _share(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh the masked tables and the dashboard extract."""
    sharing.publish_masked_tables(warehouse, _get_masking_secret())
    sharing.publish_dashboard_extract(warehouse, args.extract)


def _compact(warehouse: Warehouse, args: Arguments) -> None:
    """Remove loaded deliveries from staging, sort the trusted tables and list unused folders."""
    maintenance.unstage_loaded_deliveries(warehouse, args.feeds)
    maintenance.file_log_by_run(warehouse)
    for feed in args.feeds:
        maintenance.compact_trusted(warehouse, feed)
    print(*warehouse.unused_folders(), sep="\n")


def _purge_logs(warehouse: Warehouse, args: Arguments) -> None:
    """Truncate the exception log and the run log."""
    maintenance.empty_logs(warehouse)


def _sql(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Query the warehouse tables by name with Spark SQL."""
    warehouse.create_views()
    return warehouse.spark.sql(f"SELECT * FROM ({args.select})")


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Run a built-in query against a warehouse or an export without modifying it."""
    queries = get_builtin_queries()
    if args.name not in queries:
        raise SystemExit(
            f"there is no job {args.name}; choose one of {', '.join(queries)}"
        )
    query_params = inspect.signature(queries[args.name]).parameters
    if "user" in query_params and not args.user:
        raise SystemExit(f"{args.name} needs --user")
    run = _create_run(args)
    exception_filter = Request(
        args.run_at, _get_feed(args).log_name if args.feed else None, args.rule
    )
    settings = {"run": run, "today": run.today, "user": args.user}
    settings |= {
        "feeds": args.feeds,
        "request": exception_filter,
        "requests": [exception_filter],
    }
    if "secret" in query_params:
        settings["secret"] = _get_masking_secret()
    kwargs = {name: value for name, value in settings.items() if name in query_params}
    return queries[args.name](warehouse.spark, warehouse.root, **kwargs)


_COMMANDS = {
    "setup": (_setup, "--tables --today"),
    "stage": (_stage, "--landing --multiline --run-at --cleanse"),
    "edit": (_edit, "feed --delete --insert --run-at"),
    "repair": (_repair, ""),
    "load": (_load, "--run-at --today --strict --details"),
    "load-deliveries": (_load_deliveries, "--today --strict"),
    "load-files": (_load_files, "--landing --multiline --run-at --today --strict"),
    "watch-landing": (_watch_landing, "--landing --multiline --interval"),
    "watch-inbox": (_watch_inbox, "--inbox --today --interval"),
    "triage": (_triage, "--decisions"),
    "retry": (_retry, "--run-at --today"),
    "grant": (_grant, "email region"),
    "share": (_share, "--extract"),
    "compact": (_compact, ""),
    "purge-logs": (_purge_logs, ""),
    "sql": (_sql, "select --output"),
    "query": (_query, "name --run-at --today --user --feed --rule --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("feedgate").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    if not warehouse.exists and args.handler not in (_setup, _query):
        raise SystemExit(f"there is no warehouse at {args.warehouse}; run setup first")
    result_df = args.handler(warehouse, args)
    if args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(100, truncate=False)
    if args.strict and not result_df.filter(f"outcome = '{ROLLED_BACK}'").isEmpty():
        raise SystemExit(
            "a write was rolled back; its rejected rows are in the held tables"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedgate", description="Quality gates for data feeds."
    )
    parser.set_defaults(output=None, today=None, strict=False)
    parser.add_argument(
        "--feeds",
        type=pkgutil.resolve_name,
        default=FEEDS,
        help="your own list of feeds to stage and load, as package.module:NAME",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("warehouse", help="the root folder of the tables")
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _create_run(args: Arguments) -> Run:
    run_at = args.run_at or datetime.now()
    if not args.run_at:
        log.info("running with --run-at %s", run_at.isoformat())
    return Run(run_at, args.today or run_at.date())


def _get_feed(args: Arguments) -> Feed:
    feeds_by_name = {feed.name: feed for feed in args.feeds}
    if args.feed not in feeds_by_name:
        raise SystemExit(
            f"there is no feed {args.feed}; choose one of {', '.join(feeds_by_name)}"
        )
    return feeds_by_name[args.feed]


def _get_masking_secret() -> str:
    if not os.environ.get(SECRET_ENV_VAR):
        raise SystemExit(
            f"set {SECRET_ENV_VAR} to the secret behind the account tokens"
        )
    return os.environ[SECRET_ENV_VAR]
