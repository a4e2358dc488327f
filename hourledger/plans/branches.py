"""Load branch drop folders into the warehouse.

Each folder is a logically separate warehouse with its own staff list, rate card, dimension versions and watermarks.
All share one set of tables keyed by ``folder``, so the number of Spark jobs does not grow with the number of branches.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, month, year

from hourledger.defaults import RUN_DATE
from hourledger.forms import ENTRY, TIMESHEET, InputSpec
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import union_all
from hourledger.operators.scd2 import is_open, merge_versions
from hourledger.plans.dimensions import RATES, STAFF, VersionedDimension
from hourledger.plans.pricing import is_matched, match_versions, with_outcome
from hourledger.plans.staging import get_quarantine_table
from hourledger.plans.state import WORK_WATERMARKS
from hourledger.schemas import EMPLOYEES, RECENT_MART, STANDARD_POINTS, WORKBOOKS, Table
from hourledger.session import materialize, run_concurrently, short_lived_tables
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse
from hourledger.sources.workbooks import UNREADABLE_FILES, Workbooks, list_drop_folders

BRANCH_VERSIONS = {
    table: Table("dds", f"branch_{table.name}", f"{table.ddl}, folder string")
    for table in (EMPLOYEES, STANDARD_POINTS)
}
BRANCH_FACTS = Table(
    "dds",
    "branch_fct_works",
    "fact_id bigint, folder string, file_id bigint, source_row int, emp_id bigint, standard_point_id bigint, "
    "work_date date, topic string, amount_sheets double, amount_hours double, work_text string, standard_hours double",
)
BRANCH_MARKS = Table(
    "dds",
    "branch_load_info",
    "folder string, state_key string, service_number string, mark date",
)
BRANCH_MART = Table(
    "cdm", "branch_full_works", f"folder string, {RECENT_MART.ddl}, entries bigint"
)
BRANCH_REJECTS = Table("quarantine", "branch_rejected_work")

BRANCH_KEYS = ("folder",)
MART_GROUP_KEYS = BRANCH_MART.columns[:-2]
# File cutoff time for each run of ``refresh_branches``. None means no cutoff.
DELIVERY_TIMES = (datetime(2025, 6, 14, 12), datetime(2025, 6, 14, 18), None, None)


def to_branch_table(table: Table) -> Table:
    """Return the branch equivalent of a staging table, whose rows also record their source folder, file and line."""
    return Table(table.layer, f"branch_{table.name}")


def load_branches(
    warehouse: Warehouse, workbooks: Workbooks, lines: DataFrame, run_date: date
) -> DataFrame:
    """Run the daily load of timesheet ``lines`` for each folder that has files, and return the new facts.

    Other branches are unchanged. Unreadable files, invalid rows and rows with no matching employee or rate are
    quarantined with their source file and line. The load is published atomically, and a rerun adds nothing.
    """
    with short_lived_tables(warehouse.spark):
        delivered_folders = materialize(
            workbooks.report().select(*BRANCH_KEYS).distinct()
        )
        warehouse.note_last_ids([*BRANCH_VERSIONS.values(), BRANCH_FACTS])
        staged, _, *snapshot_watermarks = run_concurrently(
            warehouse.spark,
            partial(_stage_valid_rows, warehouse, TIMESHEET, lines, delivered_folders),
            partial(
                _replace_folders,
                warehouse,
                UNREADABLE_FILES,
                workbooks.failures(),
                delivered_folders,
            ),
            *(
                partial(_merge_snapshots, warehouse, workbooks, dimension, run_date)
                for dimension in (STAFF, RATES)
            ),
        )
        employees, points = map(warehouse.read, BRANCH_VERSIONS.values())
        watermarked = _with_watermark(
            warehouse, staged, WORK_WATERMARKS, [*BRANCH_KEYS, "service_number"]
        )
        new_rows = watermarked.filter("mark IS NULL OR work_date > mark").drop("mark")
        joined = materialize(match_versions(new_rows, employees, points, BRANCH_KEYS))
        rejects = with_outcome(
            joined.filter(~is_matched()).select(*staged.columns),
            employees,
            points,
            BRANCH_KEYS,
        )
        facts, _ = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.insert,
                BRANCH_FACTS,
                joined.filter(is_matched()),
                ["file_id", "source_row"],
            ),
            partial(_quarantine_rejects, warehouse, rejects, joined),
        )
        # As in the main warehouse, a branch's watermarks advance only if it loaded new facts.
        loaded_branch_rows = lookup_join(
            staged, facts.select(*BRANCH_KEYS).distinct(), BRANCH_KEYS
        )
        work_watermarks = loaded_branch_rows.select(
            *BRANCH_KEYS, lit(WORK_WATERMARKS), "service_number", "work_date"
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append,
                BRANCH_MART,
                _aggregate_monthly_hours(facts, employees),
            ),
            partial(
                _advance_watermarks, warehouse, [work_watermarks, *snapshot_watermarks]
            ),
        )
    warehouse.publish()
    return facts


def _replace_folders(
    warehouse: Warehouse, table: Table, rows: DataFrame, folders: DataFrame
) -> None:
    if warehouse.folders(table):
        rows = rows.unionByName(
            warehouse.read(table).join(folders, list(BRANCH_KEYS), "left_anti")
        )
    warehouse.replace(table, rows)


def _stage_valid_rows(
    warehouse: Warehouse, form: InputSpec, lines: DataFrame, folders: DataFrame
) -> DataFrame:
    table = to_branch_table(form.staged)
    valid = materialize(form.valid(lines))
    run_concurrently(
        warehouse.spark,
        partial(_replace_folders, warehouse, table, valid, folders),
        partial(
            _replace_folders,
            warehouse,
            get_quarantine_table(table),
            form.invalid(lines),
            folders,
        ),
    )
    return valid


def _with_watermark(
    warehouse: Warehouse, lines: DataFrame, state_key: str, join_keys: Sequence[str]
) -> DataFrame:
    watermarks = (
        warehouse.read(BRANCH_MARKS)
        .filter(col("state_key") == state_key)
        .select(*join_keys, "mark")
    )
    return lookup_join(
        lines, watermarks, join_keys, "left", salt_by=["file_id", "source_row"]
    )


def _merge_snapshots(
    warehouse: Warehouse, workbooks: Workbooks, dimension: VersionedDimension, day: date
) -> DataFrame:
    """Merge each readable snapshot into its branch's SCD2 dimension and return the watermark updates."""
    form = dimension.form
    table = BRANCH_VERSIONS[dimension.table]
    spec = replace(
        dimension.versioning,
        keys=(*BRANCH_KEYS, *dimension.versioning.keys),
        line_id="source_row",
    )
    folders, snapshot = run_concurrently(
        warehouse.spark,
        partial(materialize, workbooks.newest_files(form).select(*BRANCH_KEYS)),
        partial(
            materialize,
            _with_watermark(
                warehouse,
                workbooks.current_lines(form),
                dimension.mark_key,
                BRANCH_KEYS,
            ),
        ),
    )
    is_change = form.is_valid(snapshot) & expr(
        f"mark IS NULL OR {spec.changed_on} > mark"
    )
    target, others = (
        warehouse.read(table).join(folders, list(BRANCH_KEYS), how)
        for how in ("left_semi", "left_anti")
    )
    merged = merge_versions(
        target, snapshot, is_change, spec, day, warehouse.last_id(table)
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, table, merged.unionByName(others)),
        partial(_stage_valid_rows, warehouse, form, snapshot.drop("mark"), folders),
    )
    return snapshot.filter(is_change).select(
        *BRANCH_KEYS, lit(dimension.mark_key), lit(None), spec.changed_on
    )


def _quarantine_rejects(
    warehouse: Warehouse, rejects: DataFrame, tried: DataFrame
) -> None:
    if warehouse.folders(BRANCH_REJECTS):
        join_keys = [*BRANCH_KEYS, "file_name", *ENTRY]
        processed_keys = tried.select(*join_keys).distinct()
        rejects = rejects.unionByName(
            warehouse.read(BRANCH_REJECTS).join(processed_keys, join_keys, "left_anti")
        )
    warehouse.replace(BRANCH_REJECTS, rejects)


def _advance_watermarks(warehouse: Warehouse, reached: Sequence[DataFrame]) -> None:
    watermarks = union_all(
        [
            warehouse.read(BRANCH_MARKS),
            *(df.toDF(*BRANCH_MARKS.columns) for df in reached),
        ]
    )
    warehouse.replace(
        BRANCH_MARKS,
        watermarks.groupBy(*BRANCH_MARKS.columns[:-1]).agg(F.max("mark").alias("mark")),
    )


def _aggregate_monthly_hours(facts: DataFrame, employees: DataFrame) -> DataFrame:
    grain = [
        "topic",
        year("work_date").alias("year"),
        month("work_date").alias("month"),
    ]
    sums = facts.groupBy("emp_id", *grain).agg(
        F.sum("standard_hours").alias("hours"), count("*").alias("entries")
    )
    return _sum_by_mart_group(sums.join(employees, "emp_id"))


def _sum_by_mart_group(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*MART_GROUP_KEYS).agg(
        F.sum("hours").alias("hours"), F.sum("entries").alias("entries")
    )


def load_branch_folders(
    spark: SparkSession, pattern: str, output_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run ``load_branches`` on one drop folder, or on all folders matching a glob such as ``/drops/branch_*``."""
    workbooks = Workbooks.decode(list_drop_folders(spark, pattern))
    return load_branches(
        Warehouse(spark, output_dir), workbooks, workbooks.lines(TIMESHEET), run_date
    )


def workbooks_to_monthly_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial full load of new branches and return their monthly hours per employee and topic."""
    warehouse = Warehouse.at(spark, output_dir)
    files = FolderSource(spark, data_dir).read(WORKBOOKS)
    workbooks = Workbooks.decode(files)
    load_branches(warehouse, workbooks, workbooks.lines(TIMESHEET), RUN_DATE)
    return _sum_by_mart_group(
        warehouse.read(BRANCH_MART).join(
            files.select(*BRANCH_KEYS).distinct(), list(BRANCH_KEYS), "left_semi"
        )
    )


def refresh_branches(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    cutoffs: Sequence[datetime | None] = DELIVERY_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one incremental branch load for each of ``cutoffs``, using the files saved by that time.

    Returns metrics per run and branch: dimension and mart row counts after the run, and the facts added.
    """
    warehouse = Warehouse.at(spark, output_dir)
    files = FolderSource(spark, data_dir).read(WORKBOOKS)
    workbooks, metrics = Workbooks.decode(files), []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        available = workbooks.saved_before(cutoff) if cutoff else workbooks
        facts = load_branches(
            warehouse, available, available.latest_lines(TIMESHEET), run_date
        )
        warehouse = warehouse.reopen()
        metrics.append(
            _compute_branch_metrics(warehouse, files, facts).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return union_all(metrics)


def _compute_branch_metrics(
    warehouse: Warehouse, files: DataFrame, new_facts: DataFrame
) -> DataFrame:
    employees, points = map(warehouse.read, BRANCH_VERSIONS.values())
    metric_inputs = [
        files.select(*BRANCH_KEYS),
        employees.select(*BRANCH_KEYS, is_open().alias("employee")),
        points.select(*BRANCH_KEYS, is_open().alias("point")),
        new_facts.select(*BRANCH_KEYS, "standard_hours"),
        warehouse.read(BRANCH_MART).select(*BRANCH_KEYS, "entries"),
    ]
    return (
        union_all(metric_inputs, allow_missing=True)
        .groupBy(*BRANCH_KEYS)
        .agg(
            count("employee").alias("employee_versions"),
            count_if("employee").alias("open_employees"),
            count("point").alias("standard_versions"),
            count_if("point").alias("open_standards"),
            count("standard_hours").alias("new_facts"),
            coalesce(F.sum("standard_hours"), lit(0.0)).alias("new_hours"),
            count("entries").alias("mart_rows"),
        )
    )
