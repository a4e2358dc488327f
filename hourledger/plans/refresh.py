"""Daily refresh job: back up, stage, merge the dimensions, append facts and update the mart.

All changes, including watermarks and the cursor, are published atomically at the end of a run. An interrupted
run leaves the warehouse unchanged, and reruns are idempotent. If a run on raw tables stops after writing its
facts, the next run with the same date and input files resumes from that checkpoint.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    to_date,
)

from hourledger import __version__
from hourledger.audit.trail import log_changes
from hourledger.defaults import RUN_DATE, scheduled_start
from hourledger.forms import FORMS, TIMESHEET, InputSpec
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import union_all
from hourledger.operators.scd2 import is_open
from hourledger.plans.backup import take_backup
from hourledger.plans.dimensions import (
    RATES,
    STAFF,
    detect_snapshot_changes,
    merge_list,
)
from hourledger.plans.facts import (
    build_watermark_updates,
    load_work_and_marks,
    pending_facts,
)
from hourledger.plans.ingesting import keep_lists
from hourledger.plans.mart import (
    append_to_mart,
    build_cursor_entry,
    read_mart,
    read_new_facts,
)
from hourledger.plans.reconciling import take_over_mart
from hourledger.plans.staging import require_valid, stage
from hourledger.plans.state import save_state
from hourledger.quality.gate import require_valid_mart, require_sound_star
from hourledger.schemas import (
    DATES,
    DETAIL_TABLES,
    DROP_FILES,
    EMPLOYEES,
    FACTS,
    HISTORY_MART,
    LOAD_INFO,
    RECENT_MART,
    STAFF_SNAPSHOTS,
    STAGED_WORK_LOG,
    STANDARD_POINTS,
    STAR_TABLES,
    TOPICS,
    WORKS_INFO,
)
from hourledger.session import run_concurrently, short_lived_tables
from hourledger.sources.delivery import Delivery
from hourledger.sources.files import glob_paths, list_file_signatures
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse
from hourledger.sources.workbooks import UNREADABLE_FILES, Workbooks, list_drop_folders

log = logging.getLogger(__name__)


class Cancelled(Exception):
    """Raised by an ``after_step`` callback to abort a run."""


@dataclass(frozen=True)
class RunOptions:
    """Options for a refresh run.

    ``started_at`` is the timestamp of the backup and audit entries; it defaults to the run date's scheduled start.
    ``strict`` rejects the whole delivery if any row is invalid, instead of quarantining such rows.
    ``after_step`` is called with the name of each completed step: backup, staging, facts and state.
    """

    started_at: datetime | None = None
    backups_dir: str | None = None
    strict: bool = False
    after_step: Callable[[str], None] = partial(log.info, "Finished the step: %s")


@dataclass(frozen=True)
class RunResult:
    """The facts and mart rows appended by a run, as written."""

    facts: DataFrame
    mart_rows: DataFrame


def refresh(
    warehouse: Warehouse,
    delivery: Delivery,
    run_date: date,
    options: RunOptions = RunOptions(),
    run_key: str | None = None,
) -> RunResult:
    """Back up the warehouse, load one delivery and publish the result.

    ``run_key`` must be unique per delivery and date. If given, the run reuses the staging tables, dimensions
    and facts checkpointed by an interrupted run with the same key, instead of recomputing them.
    """
    started_at = options.started_at or scheduled_start(run_date)
    run_concurrently(
        warehouse.spark,
        partial(
            take_backup,
            warehouse.reopen(),
            started_at,
            options.backups_dir,
            incremental=True,
        ),
        partial(warehouse.note_last_ids, DETAIL_TABLES),
    )
    options.after_step("backup")
    if options.strict:
        require_valid(warehouse.reopen(), delivery.by_form())
    if delivery.unreadable_files is not None:
        warehouse.replace(UNREADABLE_FILES, delivery.unreadable_files)
    with short_lived_tables(warehouse.spark):
        result = _load(
            warehouse, delivery, run_date, started_at, options.after_step, run_key
        )
    warehouse.publish()
    return result


def _load_star(
    warehouse: Warehouse,
    delivery: Delivery,
    run_date: date,
    after_step: Callable[[str], None],
) -> tuple[DataFrame, list[DataFrame | None], dict]:
    """Write staging, dimensions and facts. Return the new facts, watermark updates and SCD2 dimension changes."""
    is_new = (
        col("received_on") > delivery.staged_until if delivery.staged_until else None
    )
    staged, staff_watermark, rates_watermark = run_concurrently(
        warehouse.spark,
        partial(stage, warehouse, TIMESHEET, delivery.work_log, is_new=is_new),
        partial(merge_list, warehouse, STAFF, delivery.staff, run_date),
        partial(merge_list, warehouse, RATES, delivery.rates, run_date),
    )
    after_step("staging")

    (facts, work_watermarks), changes = run_concurrently(
        warehouse.spark,
        partial(load_work_and_marks, warehouse, staged),
        partial(warehouse.pending_changes, [EMPLOYEES, STANDARD_POINTS]),
    )
    return facts, [staff_watermark, rates_watermark, work_watermarks], changes


def _resume_star(
    warehouse: Warehouse, delivery: Delivery, after_step: Callable[[str], None]
) -> tuple[DataFrame, list[DataFrame | None], dict]:
    """Reconstruct the result of ``_load_star`` from the tables checkpointed by an interrupted run."""
    after_step("staging")
    snapshots = (STAFF, delivery.staff), (RATES, delivery.rates)
    watermarks = [
        detect_snapshot_changes(warehouse, dimension, df)[1]
        for dimension, df in snapshots
        if df is not None
    ]
    facts = pending_facts(warehouse)
    watermarks.append(
        build_watermark_updates(warehouse, warehouse.read(STAGED_WORK_LOG), facts)
    )
    return facts, watermarks, warehouse.pending_changes([EMPLOYEES, STANDARD_POINTS])


def _load(
    warehouse: Warehouse,
    delivery: Delivery,
    run_date: date,
    started_at: datetime,
    after_step: Callable[[str], None],
    run_key: str | None,
) -> RunResult:
    if run_key and warehouse.take_up(run_key):
        facts, watermarks, changes = _resume_star(warehouse, delivery, after_step)
    else:
        facts, watermarks, changes = _load_star(
            warehouse, delivery, run_date, after_step
        )
        if run_key:
            warehouse.set_aside(run_key)
    after_step("facts")

    changes |= warehouse.pending_changes([TOPICS, DATES])
    bulk_inserts = warehouse.pending_changes([WORKS_INFO, FACTS])
    unaggregated_facts = read_new_facts(warehouse)

    def update_mart() -> DataFrame:
        appended_rows = append_to_mart(warehouse, unaggregated_facts, run_date).rows
        require_valid_mart(warehouse)
        return appended_rows

    def save_load_state() -> dict:
        save_state(warehouse, [*watermarks, build_cursor_entry(unaggregated_facts)])
        return warehouse.pending_changes([LOAD_INFO])

    def save_state_and_audit() -> None:
        # Write audit entries for the two large tables to separate files, so replays of other tables can skip them.
        log_bulk_inserts = partial(
            log_changes, warehouse, started_at, bulk_inserts, only_inserts=True
        )
        state_changes, _ = run_concurrently(
            warehouse.spark, save_load_state, log_bulk_inserts
        )
        log_changes(warehouse, started_at, changes | state_changes)

    validate_star = partial(require_sound_star, warehouse, changes | bulk_inserts)
    mart_rows, *_ = run_concurrently(
        warehouse.spark, update_mart, validate_star, save_state_and_audit
    )
    after_step("state")
    return RunResult(facts, mart_rows)


def _input_file_signatures(source: FolderSource, *specs: InputSpec) -> list:
    """Return the file signatures of the raw tables for the given input specs."""
    spark = source.spark
    return [
        list_file_signatures(spark, path)
        for spec in specs
        for path in glob_paths(spark, source.path_of(spec.table))
    ]


def refresh_from_tables(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """Run the daily job on a folder with the three raw tables."""
    source = FolderSource(spark, input_dir)
    run_key = hashlib.sha256(
        repr((__version__, run_date, _input_file_signatures(source, *FORMS))).encode()
    ).hexdigest()
    delivery = Delivery.from_tables(source, run_date)
    return refresh(
        Warehouse.existing(spark, warehouse_dir), delivery, run_date, options, run_key
    )


def refresh_from_drop_folders(
    spark: SparkSession,
    drop_dirs: Sequence[str],
    warehouse_dir: str,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> RunResult:
    """Run the daily job on the spreadsheets in ``drop_dirs``, given as paths or glob patterns.

    The warehouse retains each folder's last readable snapshots, so a corrupt or missing file does not mark employees
    as terminated. To retire a folder, submit header-only snapshots.
    """
    warehouse = Warehouse.existing(spark, warehouse_dir)
    with short_lived_tables(spark):
        return _refresh_from_files(
            warehouse,
            Workbooks.decode(list_drop_folders(spark, *drop_dirs)),
            run_date,
            options,
        )


def _refresh_from_files(
    warehouse: Warehouse, workbooks: Workbooks, run_date: date, options: RunOptions
) -> RunResult:
    delivery = Delivery.from_workbooks(
        workbooks, run_date, partial(keep_lists, warehouse, workbooks)
    )
    return refresh(warehouse, delivery, run_date, options)


def catch_up(
    source: FolderSource,
    warehouse_dir: str,
    run_dates: list[date],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Backfill missed runs in date order, each using the data received by its run date.

    Each run sees all of those lines but stages only the ones received since the previous run. If the work log
    files or the warehouse changed between runs, it restages all of them.

    Returns one row per run with the resulting dimension and mart row counts and totals for the facts it added.
    """
    warehouse = Warehouse.existing(source.spark, warehouse_dir)
    if not run_dates:
        return _run_metrics(warehouse, warehouse.read(FACTS), RUN_DATE).limit(0)
    metrics = []
    last_run_date = None
    last_run_state = None
    for run_date in sorted(run_dates):
        warehouse = warehouse.reopen()
        log_signatures = _input_file_signatures(source, TIMESHEET)
        staged_until = (
            last_run_date
            if (warehouse.version, log_signatures) == last_run_state
            else None
        )
        delivery = Delivery.from_tables(source, run_date)
        received = delivery.work_log.filter(col("received_on") <= run_date)
        result = refresh(
            warehouse,
            replace(delivery, work_log=received, staged_until=staged_until),
            run_date,
            options,
        )
        last_run_date = run_date
        last_run_state = (warehouse.version, log_signatures)
        metrics.append(_run_metrics(warehouse.reopen(), result.facts, run_date))
    return union_all(metrics)


def _run_metrics(
    warehouse: Warehouse, new_facts: DataFrame, run_date: date
) -> DataFrame:
    employees = warehouse.read(EMPLOYEES)
    row_count = count("*")
    metrics = {
        "employee_versions": employees.agg(row_count),
        "open_employees": employees.agg(count_if(is_open())),
        "standard_versions": warehouse.read(STANDARD_POINTS).agg(row_count),
        "new_facts": new_facts.agg(row_count),
        "new_hours": new_facts.agg(coalesce(F.sum("standard_hours"), lit(0.0))),
        "recent_rows": warehouse.read(RECENT_MART).agg(row_count),
        "history_rows": warehouse.read(HISTORY_MART).agg(row_count),
    }
    columns = [metric.scalar().alias(name) for name, metric in metrics.items()]
    return warehouse.spark.range(1, numPartitions=1).select(
        lit(run_date).alias("run_date"), *columns
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job on a clone of the stored tables and return the mart rows it wrote."""
    warehouse = Warehouse.cloned_from(FolderSource(spark, data_dir), DETAIL_TABLES)
    return refresh_from_tables(spark, data_dir, warehouse.location, run_date).mart_rows


def refresh_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a clone of the stored tables with one run per staff snapshot date."""
    source = FolderSource(spark, data_dir)
    date_rows = (
        source.read(STAFF_SNAPSHOTS).select("snapshot_date").distinct().collect()
    )
    return catch_up(
        source,
        Warehouse.cloned_from(source, DETAIL_TABLES).location,
        [row[0] for row in date_rows],
    )


def refresh_from_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily job for the day after each ``drop_files`` delivery, on a clone of the stored tables and mart.

    Returns the final mart aggregated by tier and group, with an ``employed`` flag for current employees.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, DETAIL_TABLES, warehouse_dir)
    files = source.read_checked(DROP_FILES)
    run_dates = files.select(date_add(to_date("modified_at"), 1)).distinct()
    with short_lived_tables(spark):
        workbooks, date_rows, _ = run_concurrently(
            spark,
            partial(Workbooks.decode, files),
            run_dates.collect,
            partial(take_over_mart, warehouse, source),
        )
        warehouse.publish()
        for (run_date,) in sorted(date_rows):
            available_workbooks = workbooks.saved_before(
                datetime.combine(run_date, time.min)
            )
            _refresh_from_files(
                warehouse.reopen(), available_workbooks, run_date, RunOptions()
            )
    warehouse = warehouse.reopen()
    groups = read_mart(warehouse).groupBy("tier", *RECENT_MART.columns[:-1])
    totals = groups.agg(count("*").alias("mart_rows"), F.sum("hours").alias("hours"))
    staff = (
        warehouse.read(EMPLOYEES)
        .groupBy("service_number")
        .agg(bool_or(is_open()).alias("employed"))
    )
    return lookup_join(
        totals, staff, ["service_number"], "left", probe=read_mart(warehouse)
    ).fillna(False, "employed")


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``row_count`` for each star schema table and the mart, and total ``hours`` for the facts and mart."""

    def compute_totals(
        name: str, df: DataFrame, hours_col: str | None = None
    ) -> DataFrame:
        total_hours = (
            coalesce(F.sum(hours_col), lit(0.0))
            if hours_col
            else lit(None).cast("double")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total_hours.alias("hours"),
        )

    dimension_totals = [
        compute_totals(table.name, warehouse.read(table))
        for table in STAR_TABLES
        if table != FACTS
    ]
    fact_totals = compute_totals(FACTS.name, warehouse.read(FACTS), "standard_hours")
    return union_all(
        [
            *dimension_totals,
            fact_totals,
            compute_totals("mart", read_mart(warehouse), "hours"),
        ]
    )
