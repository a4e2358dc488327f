"""Ingest delivered spreadsheets into raw tables, preserving the values as entered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourledger.forms import RATE_CARD, STAFF_LIST, TIMESHEET, InputSpec
from hourledger.schemas import WORKBOOKS, Table
from hourledger.session import run_concurrently
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.workbooks import (
    UNREADABLE_FILES,
    Workbooks,
    list_drop_folders,
    build_read_report,
)


def raw_table(form: InputSpec) -> Table:
    """Return the table that holds an input type's raw rows from all folders."""
    return Table("raw", f"branch_{form.staged.name}")


def keep_lists(store: Store, workbooks: Workbooks, form: InputSpec) -> DataFrame:
    """Overwrite the raw snapshot of each folder that has a readable file, and return the snapshots of all folders.

    A folder with no readable files retains its previous snapshot, whereas a header-only file clears it.
    """
    table = raw_table(form)
    lines = workbooks.current_lines(form).select(
        "folder", "source_row", "file_id", *form.headers
    )
    if store.folders(table):
        lines = lines.unionByName(
            store.read(table).join(workbooks.newest_files(form), "folder", "left_anti")
        )
    return store.replace(table, lines)


def ingest(store: Store, files: DataFrame, form: InputSpec) -> DataFrame:
    """Publish and return the raw table for one input type, and replace its rows in the unreadable files report.

    The raw work log is overwritten with the lines of all readable timesheets. For snapshots, see ``keep_lists``.
    """
    workbooks = Workbooks.decode(files, [form])
    failures = workbooks.failures()
    if store.folders(UNREADABLE_FILES):
        failures = failures.unionByName(
            store.read(UNREADABLE_FILES).filter(col("kind") != form.kind)
        )

    def write_raw_table() -> DataFrame:
        if form is TIMESHEET:
            return store.replace(
                raw_table(form), workbooks.lines(form).drop("file_name")
            )
        return keep_lists(store, workbooks, form)

    raw_rows, _ = run_concurrently(
        store.spark, write_raw_table, partial(store.replace, UNREADABLE_FILES, failures)
    )
    store.publish()
    return raw_rows


def ingest_timesheet_folders(
    spark: SparkSession, pattern: str, output_dir: str
) -> DataFrame:
    """Ingest timesheets non-recursively from a drop folder, or from all folders matching a glob."""
    return ingest(
        Store(spark, output_dir), list_drop_folders(spark, pattern), TIMESHEET
    )


def ingest_work_log_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every delivered timesheet into one typed table, selecting columns by header."""
    return ingest(
        Store.at(spark, output_dir),
        FolderSource(spark, data_dir).read(WORKBOOKS),
        TIMESHEET,
    )


def ingest_staff_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload each branch's staff snapshot from its latest readable file."""
    return ingest(
        Store.at(spark, output_dir),
        FolderSource(spark, data_dir).read(WORKBOOKS),
        STAFF_LIST,
    )


def ingest_rate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload each branch's rate card from its latest readable file."""
    return ingest(
        Store.at(spark, output_dir),
        FolderSource(spark, data_dir).read(WORKBOOKS),
        RATE_CARD,
    )


def workbook_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input type, read status and row count of every delivered file."""
    return build_read_report(FolderSource(spark, data_dir).read(WORKBOOKS)).drop(
        "modified_at"
    )
