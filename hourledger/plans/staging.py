"""Staging table reloads that either quarantine invalid rows or reject the whole load."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from hourledger.forms import FORMS, RATE_CARD, STAFF_LIST, TIMESHEET, InputSpec
from hourledger.operators.keyed import union_all
from hourledger.operators.summaries import count_rows
from hourledger.schemas import WORK_LOG, Table
from hourledger.session import run_concurrently
from hourledger.sources.delivery import latest_snapshot
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.warehouse import Warehouse

VIOLATIONS = Table(
    "quarantine",
    "violations",
    "table_name string, row_id bigint, column_name string, rule string",
)
REFUSALS = Table("quarantine", "refusals", f"{VIOLATIONS.ddl}, commit_no bigint")


class InputValidationError(Exception):
    """Raised when the input to an atomic load fails validation. ``violations`` holds the rule violations."""

    def __init__(self, violations: DataFrame):
        super().__init__(
            f"Staging was left as it is: see the table {REFUSALS.path} for the broken rules."
        )
        self.violations = violations


def get_quarantine_table(staging_table: Table) -> Table:
    """Return the quarantine table that holds a staging table's invalid rows."""
    return Table("quarantine", f"invalid_{staging_table.name}")


def stage(
    store: Store,
    form: InputSpec,
    rows: DataFrame,
    table: Table | None = None,
    is_new: Column | None = None,
) -> DataFrame:
    """Overwrite an input's staging table with the valid rows and its quarantine table with the invalid rows.

    If ``is_new`` is given, append only the matching rows. The two tables must already hold exactly the rest of
    ``rows``. Existing files are preserved, so incremental backups do not have to copy them again.
    """
    table = table or form.staged
    write, rows = (
        (store.replace, rows) if is_new is None else (store.append, rows.filter(is_new))
    )
    written_df, _ = run_concurrently(
        store.spark,
        partial(write, table, form.valid(rows)),
        partial(write, get_quarantine_table(table), form.invalid(rows)),
    )
    return written_df if is_new is None else store.read(table)


def require_valid(store: Store, inputs: Mapping[InputSpec, DataFrame]) -> None:
    """If any input row is invalid, append the violations to ``REFUSALS`` and raise ``InputValidationError``."""
    input_violations = union_all(form.violations(rows) for form, rows in inputs.items())
    violations = store.append(
        REFUSALS, input_violations.withColumn("commit_no", lit(store.version + 1))
    ).drop("commit_no")
    if not violations.isEmpty():
        store.publish()
        raise InputValidationError(violations)


def stage_atomically(store: Store, inputs: Mapping[InputSpec, DataFrame]) -> None:
    """Publish the new staging tables in a single commit, provided every input row is valid."""
    require_valid(store, inputs)
    writes = [
        partial(store.replace, form.staged, form.valid(rows))
        for form, rows in inputs.items()
    ]
    run_concurrently(store.spark, *writes)
    store.publish()


def stage_work_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload and return the work log staging table, applying input defaults and quarantining invalid rows."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    staged_df = stage(
        warehouse, TIMESHEET, FolderSource(spark, data_dir).read_checked(WORK_LOG)
    )
    warehouse.publish()
    return staged_df


def strict_refresh_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attempt an atomic load of the latest inputs twice: first with all rows, then with only the valid rows.

    Returns one row per attempt and input, with the input, invalid and staged row counts and the publish status.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    raw_inputs = {TIMESHEET: source.read(WORK_LOG)}
    raw_inputs |= {
        form: latest_snapshot(source.read(form.table))
        for form in (STAFF_LIST, RATE_CARD)
    }
    valid_inputs = {
        form: rows.filter(form.is_valid(rows)) for form, rows in raw_inputs.items()
    }
    return union_all(
        [
            _attempt_strict_load(warehouse, 1, raw_inputs),
            _attempt_strict_load(warehouse, 2, valid_inputs),
        ]
    )


def _attempt_strict_load(
    warehouse: Warehouse, attempt: int, inputs: Mapping[InputSpec, DataFrame]
) -> DataFrame:
    try:
        stage_atomically(warehouse, inputs)
        published = True
    except InputValidationError:
        published = False
    reader = warehouse.reopen()
    input_counts = count_rows(
        {form.table.name: inputs[form] for form in FORMS}, "table_name", "offered_rows"
    )
    staged_counts = count_rows(
        {form.table.name: reader.read(form.staged) for form in FORMS},
        "table_name",
        "staged_rows",
    )
    violations = reader.read(REFUSALS).filter(col("commit_no") == reader.version)
    invalid_counts = violations.groupBy("table_name").agg(
        count_distinct("row_id").alias("invalid_rows")
    )
    return (
        input_counts.join(staged_counts, "table_name")
        .join(invalid_counts, "table_name", "left")
        .withColumns({"attempt": lit(attempt), "published": lit(published)})
        .fillna(0, "invalid_rows")
        .select(
            "attempt",
            "table_name",
            "offered_rows",
            "invalid_rows",
            "published",
            "staged_rows",
        )
    )
