"""Manage a timesheet warehouse: initialize it, run daily loads, publish reports and perform maintenance."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, time
from inspect import signature
from typing import Any

from pyspark.sql import SparkSession

from hourledger.catalog import READING_QUERIES
from hourledger.plans import (
    backup,
    branches,
    corrections,
    publishing,
    reconciling,
    refresh,
    setup,
)
from hourledger.plans.staging import InputValidationError
from hourledger.quality.gate import ConstraintViolation
from hourledger.reports.dashboards import publish_dashboards
from hourledger.reports.views import VIEWS, report_views
from hourledger.reports.work import recent_sums
from hourledger.schemas import HISTORY_MART, RECENT_MART
from hourledger.session import build_session, short_lived_tables
from hourledger.sources.database import Database
from hourledger.sources.delivery import Delivery
from hourledger.sources.folder import FolderSource, SchemaMismatch
from hourledger.sources.store import Store
from hourledger.sources.warehouse import LayeredSource, Warehouse
from hourledger.sources.workbooks import Workbooks, list_drop_folders
from hourledger.star import Star

log = logging.getLogger(__name__)

_EXPECTED_ERRORS = (
    InputValidationError,
    ConstraintViolation,
    SchemaMismatch,
    backup.UnusableBackup,
    FileNotFoundError,
)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse if it does not already exist."""
    setup.create_warehouse(spark, args.warehouse, args.stored)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily load, then publish the dashboards if --dashboards is set."""
    options = refresh.RunOptions(
        started_at=args.at, backups_dir=args.backups, strict=args.strict
    )
    run_refresh = (
        refresh.refresh_from_drop_folders if args.drop else refresh.refresh_from_tables
    )
    result = run_refresh(
        spark, args.drop or args.tables, args.warehouse, args.date, options
    )
    log.info("Loaded %d facts.", result.facts.count())
    if args.output:
        _dashboards(spark, args)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missed daily loads in order."""
    options = refresh.RunOptions(started_at=args.at, backups_dir=args.backups)
    run_metrics = refresh.catch_up(
        FolderSource(spark, args.tables), args.warehouse, args.dates, options
    )
    run_metrics.orderBy("run_date").show(len(args.dates))


def _dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the datasets for the work and staff dashboards."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    publish_dashboards(
        warehouse,
        recent_sums(Star(warehouse), args.date),
        Store(spark, args.output),
        args.date,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite both mart tiers in a SQL database. With --views, also replace the four report views."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    url = args.url or spark.conf.get(publishing.DATABASE_URL_SETTING)
    database = Database(
        spark, url, dict(option.split("=", 1) for option in args.option)
    )
    publishing.publish_mart(
        database, warehouse.read(RECENT_MART), warehouse.read(HISTORY_MART)
    )
    if args.views:
        publishing.publish_views(database, report_views(warehouse, args.date))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the result of a Spark SQL query over the tables and report views."""
    referenced_views = [view for view in VIEWS if view in args.query.lower()]
    setup.register_views(
        Warehouse.existing(spark, args.warehouse), args.date, referenced_views
    )
    spark.sql(args.query).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, data quality check or analysis. Queries that read raw inputs also require --drop or --tables."""
    raw_source = FolderSource(spark, args.tables) if args.tables else None
    if args.drop:
        raw_source = Delivery.from_workbooks(
            Workbooks.decode(list_drop_folders(spark, *args.drop)), args.date
        )
    query = READING_QUERIES[args.name]
    parameters = signature(query).parameters.values()
    date_by_type = {date: args.date, datetime: datetime.combine(args.date, time.min)}
    dates = {
        param.name: date_by_type[param.annotation]
        for param in parameters
        if param.annotation in date_by_type
    }
    result = query(
        spark,
        LayeredSource(Warehouse.existing(spark, args.warehouse), raw_source),
        **dates | dict(args.set),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parse_query_argument(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, converting the value to a number, date or datetime where possible."""
    name, value = text.split("=", 1)
    for parse in (int, float, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _retry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load previously rejected rows whose employee and rate can now be resolved."""
    facts = corrections.load_recovered_work(
        Warehouse.existing(spark, args.warehouse), args.date, args.at
    )
    log.info("Recovered %d lines.", facts.count())


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate facts invalidated by backdated changes and rebuild the mart."""
    stale_facts = corrections.restate_warehouse(
        Warehouse.existing(spark, args.warehouse), args.date, args.at
    )
    log.info("Corrected %d facts.", stale_facts.count())


def _rebuild_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the mart from all facts."""
    corrections.consolidate_mart(
        Warehouse.existing(spark, args.warehouse), args.date, args.at
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair mart groups that do not match the facts. With --stored, import that mart first."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    if args.stored:
        reconciling.take_over_mart(warehouse, FolderSource(spark, args.stored))
    log.info(
        "Repaired %d groups.", reconciling.repair_mart(warehouse, args.date).count()
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the folders appended by daily loads without changing any rows."""
    setup.compact(Warehouse.existing(spark, args.warehouse))


def _backup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a full backup, which later loads use as the base for incremental backups."""
    full_backup = backup.take_backup(
        Warehouse.existing(spark, args.warehouse), args.at, args.backups
    )
    log.info("Backed up to %s.", full_backup.location)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the warehouse from a backup."""
    backup.restore_backup(Store(spark, args.backup), Warehouse(spark, args.warehouse))


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate the warehouse tables for a reload, preserving the audit log."""
    setup.truncate_for_reload(
        Warehouse.existing(spark, args.warehouse), args.at, confirmed=args.confirm
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders no longer referenced by any table. They can be expired once no query is reading them."""
    for folder in Warehouse.existing(spark, args.warehouse).superseded_folders():
        print(folder)


def _load_branches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily load for the given branches, each with its own staff list, rate card and watermarks."""
    branches.load_branch_folders(spark, args.drops, args.warehouse, args.date)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_date: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument("warehouse", help="location of the warehouse")
        if with_date:
            sub.add_argument(
                "--date",
                type=date.fromisoformat,
                default=date.today(),
                help="run date (default: today)",
            )
        sub.set_defaults(run=handler, at=datetime.now())
        return sub

    def add_raw_inputs(sub: argparse.ArgumentParser, required: bool) -> None:
        input_group = sub.add_mutually_exclusive_group(required=required)
        input_group.add_argument(
            "--drop",
            nargs="+",
            help="folders, or globs of them, with the forms as spreadsheets",
        )
        input_group.add_argument("--tables", help=tables_help)

    tables_help = "folder with the three raw tables as Parquet"
    backups_help = "folder for backups (default: <warehouse>/backups)"
    rows_help = "rows to show (default: 50)"

    sub = add_command("init", _init, with_date=False)
    sub.add_argument(
        "--stored", help="folder with the eight detail tables to take over"
    )

    sub = add_command("refresh", _refresh)
    add_raw_inputs(sub, required=True)
    sub.add_argument(
        "--strict",
        action="store_true",
        help="refuse the delivery if any row is invalid",
    )
    sub.add_argument(
        "--dashboards", dest="output", help="location of the dashboards' datasets"
    )
    sub.add_argument("--backups", help=backups_help)

    sub = add_command("catch-up", _catch_up, with_date=False)
    sub.add_argument("--tables", required=True, help=tables_help)
    sub.add_argument(
        "--dates",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        help="the missed run dates",
    )
    sub.add_argument("--backups", help=backups_help)

    sub = add_command("load-branches", _load_branches)
    sub.add_argument(
        "--drops", required=True, help="a drop folder, or a glob of several"
    )

    sub = add_command("dashboards", _dashboards)
    sub.add_argument("--output", required=True, help="location of the datasets")

    sub = add_command("publish", _publish)
    sub.add_argument(
        "--views", action="store_true", help="publish the report views too"
    )
    sub.add_argument(
        "--url",
        help=f"JDBC URL (default: the setting {publishing.DATABASE_URL_SETTING})",
    )
    sub.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a JDBC option",
    )

    sub = add_command("sql", _sql)
    sub.add_argument("query")
    sub.add_argument("--rows", type=int, default=50, help=rows_help)

    sub = add_command("query", _query)
    sub.add_argument(
        "name", choices=READING_QUERIES, metavar="name", help="one of: %(choices)s"
    )
    add_raw_inputs(sub, required=False)
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_query_argument,
        metavar="NAME=VALUE",
        help="an argument",
    )
    sub.add_argument("--output", help="new folder for the whole result as Parquet")
    sub.add_argument("--rows", type=int, default=50, help=rows_help)

    add_command("retry", _retry)
    add_command("restate", _restate)
    add_command("rebuild-mart", _rebuild_mart)
    add_command("reconcile", _reconcile).add_argument(
        "--stored", help="folder with the two tiers of a stored mart"
    )
    add_command("compact", _compact, with_date=False)
    add_command("backup", _backup, with_date=False).add_argument(
        "--backups", help=backups_help
    )
    add_command("restore", _restore, with_date=False).add_argument(
        "--backup", required=True, help="folder of one backup"
    )
    add_command("reset", _reset, with_date=False).add_argument(
        "--confirm", action="store_true", required=True
    )
    add_command("superseded", _superseded, with_date=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on an expected error, in which case the warehouse tables are unchanged."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourledger").setLevel(logging.INFO)
    spark = build_session()
    try:
        with short_lived_tables(spark):
            args.run(spark, args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
