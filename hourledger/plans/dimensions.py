"""Load the five dimensions: two SCD Type 2 and three insert-only.

Functions that take ``data_dir`` run a single load step on an isolated clone of the stored tables.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    isnull,
    lit,
    month,
    when,
    year,
)

from hourledger.defaults import RUN_DATE
from hourledger.forms import RATE_CARD, STAFF_LIST, TIMESHEET, InputSpec
from hourledger.operators.constraints import drop_null_keys
from hourledger.operators.joins import bloom_prefilter, sparse_lookup_join
from hourledger.operators.keyed import assign_ids, union_all
from hourledger.operators.scd2 import Scd2Spec, merge_versions, with_version_numbers
from hourledger.plans import state
from hourledger.plans.pricing import join_rate_version
from hourledger.plans.staging import stage
from hourledger.schemas import (
    DATES,
    EMPLOYEES,
    LOAD_INFO,
    STANDARD_POINTS,
    TOPICS,
    UNIQUE_KEYS,
    WORK_LOG,
    WORKS_INFO,
    Table,
)
from hourledger.session import materialize, run_concurrently
from hourledger.sources.delivery import get_snapshot_as_of
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse

LINE_NO = "_line_no"


@dataclass(frozen=True)
class VersionedDimension:
    """An SCD2 dimension loaded from full snapshots, and the state key of its watermark."""

    table: Table
    form: InputSpec
    mark_key: str
    versioning: Scd2Spec


STAFF = VersionedDimension(
    EMPLOYEES,
    STAFF_LIST,
    state.EMPLOYEES_WATERMARK,
    Scd2Spec(
        "emp_id",
        ("service_number",),
        ("employee_name", "position_name"),
        "staff_row_id",
    ),
)
RATES = VersionedDimension(
    STANDARD_POINTS,
    RATE_CARD,
    state.STANDARDS_WATERMARK,
    Scd2Spec(
        "standard_point_id", ("standard_id",), ("ratio", "standard_text"), "rate_row_id"
    ),
)


def merge_list(
    warehouse: Warehouse,
    dimension: VersionedDimension,
    listed: DataFrame | None,
    run_date: date,
) -> DataFrame | None:
    """Stage a full snapshot, merge it into its dimension and return the state entry for the new watermark.

    Only valid rows dated after the table-level watermark count as changes. An invalid row still prevents its key
    from being expired, so a data entry error is not treated as a deletion.
    """
    if listed is None:
        return None

    def merge_snapshot() -> DataFrame:
        table = dimension.table
        spec = dimension.versioning
        is_change, watermark_entry = detect_snapshot_changes(
            warehouse, dimension, listed
        )
        merged = merge_versions(
            warehouse.read(table),
            listed,
            is_change,
            spec,
            run_date,
            warehouse.last_id(table),
        )
        warehouse.replace(table, merged)
        return watermark_entry

    return run_concurrently(
        warehouse.spark,
        merge_snapshot,
        partial(stage, warehouse, dimension.form, listed),
    )[0]


def detect_snapshot_changes(
    warehouse: Warehouse, dimension: VersionedDimension, listed: DataFrame
) -> tuple[Column, DataFrame]:
    """Return a predicate for changed snapshot rows and the state entry that advances the watermark past them."""
    is_change = dimension.form.is_valid(listed)
    change_date_col = dimension.versioning.changed_on
    if watermark := state.get_saved_date(warehouse.read(LOAD_INFO), dimension.mark_key):
        is_change &= col(change_date_col) > watermark
    return is_change, state.build_max_value_entry(
        listed.filter(is_change), change_date_col, dimension.mark_key, "last_date"
    )


@dataclass(frozen=True)
class DimensionMembers:
    """The ``rows`` of an insert-only dimension that a batch references, with their surrogate keys.

    ``has_repeats`` is true if any of their natural keys has duplicates in the stored table. If the batch has line
    numbers, a new member's id is ``last_id`` plus its lowest line number, and ``shared`` excludes new members
    referenced by only one line.
    """

    table: Table
    rows: DataFrame
    has_repeats: bool
    last_id: int
    shared: DataFrame | None = None

    def with_ids(self, lines: DataFrame) -> DataFrame:
        """Add the surrogate key to the batch's numbered lines, shuffling only those that may match ``shared``."""
        keys = UNIQUE_KEYS[self.table]
        id_col = self.table.id_column
        joined = sparse_lookup_join(lines, self.shared, keys, salt_by=[LINE_NO])
        return joined.withColumn(id_col, coalesce(id_col, col(LINE_NO) + self.last_id))


def insert_missing_members(
    warehouse: Warehouse, table: Table, batch: DataFrame
) -> DimensionMembers:
    """Insert missing members into an insert-only dimension and return all members of ``batch`` with their ids.

    The dimension is scanned once and Bloom-filtered, so only rows likely to match the batch are shuffled. Later
    lookups use the result, which is bounded by the batch size. Rows with a unique ``LINE_NO`` derive their ids
    from it, which avoids a second shuffle.
    """
    keys = list(UNIQUE_KEYS[table])
    id_col = table.id_column
    stored = bloom_prefilter(
        drop_null_keys(warehouse.read(table).select(id_col, *keys), [id_col, *keys]),
        batch,
        keys,
    )
    combined = union_all([batch, stored], allow_missing=True)
    min_exprs = [
        F.min(column).alias(column) for column in combined.columns if column not in keys
    ]
    aggregated = combined.groupBy(*keys).agg(
        *min_exprs,
        count_if(isnull(id_col)).alias("uses"),
        count(id_col).alias("stored"),
    )
    batch_members, last_id = run_concurrently(
        warehouse.spark,
        partial(materialize, aggregated.filter("uses > 0"), compact=True),
        partial(warehouse.last_id, table),
    )
    missing = batch_members.filter("stored = 0").drop(id_col)
    has_line_numbers = LINE_NO in batch.columns
    new_members = (
        missing.withColumn(id_col, col(LINE_NO) + last_id)
        if has_line_numbers
        else assign_ids(missing, id_col, last_id, keys)
    )
    inserted, is_unique = run_concurrently(
        warehouse.spark,
        partial(warehouse.append, table, new_members),
        batch_members.filter("stored > 1").isEmpty,
    )
    existing = batch_members.filter("stored > 0")
    existing = (
        existing if is_unique else existing.drop(id_col).join(stored, keys)
    ).select(*table.columns)
    shared = (
        existing.unionByName(new_members.filter("uses > 1").select(*table.columns))
        if has_line_numbers
        else None
    )
    return DimensionMembers(
        table, inserted.unionByName(existing), not is_unique, last_id, shared
    )


def add_topics(warehouse: Warehouse, lines: DataFrame) -> DimensionMembers:
    return insert_missing_members(
        warehouse, TOPICS, lines.select(col("topic").alias("topic_name"))
    )


def add_dates(warehouse: Warehouse, lines: DataFrame) -> DimensionMembers:
    dates = lines.select(
        col("work_date").alias("calendar_date"),
        year("work_date").alias("cal_year"),
        month("work_date").alias("cal_month"),
        dayofmonth("work_date").alias("cal_day"),
    )
    return insert_missing_members(warehouse, DATES, dates)


def add_work_info(warehouse: Warehouse, lines: DataFrame) -> DimensionMembers:
    """Insert missing work attributes for lines that have a rate version, even if the employee is unknown."""
    rated = lines.filter(col("standard_point_id").isNotNull())
    line_no_cols = [LINE_NO] if LINE_NO in lines.columns else []
    return insert_missing_members(
        warehouse, WORKS_INFO, rated.select(*UNIQUE_KEYS[WORKS_INFO], *line_no_cols)
    )


def load_employees(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the latest staff snapshot: expire removed employees, add a version per change. Return all versions."""
    return _load_versions(FolderSource(spark, data_dir), STAFF, run_date)


def load_standards(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the latest rate card: expire removed standard points, add a version per change. Return all versions."""
    return _load_versions(FolderSource(spark, data_dir), RATES, run_date)


def _load_versions(
    source: FolderSource, dimension: VersionedDimension, run_date: date
) -> DataFrame:
    warehouse = Warehouse.cloned_from(source, [dimension.table, LOAD_INFO])
    spec = dimension.versioning
    snapshot = get_snapshot_as_of(source.read_checked(dimension.form.table), run_date)
    state.save_state(warehouse, [merge_list(warehouse, dimension, snapshot, run_date)])
    warehouse.publish()
    versions = with_version_numbers(warehouse.read(dimension.table), spec)
    return versions.select(
        *spec.keys, "version_no", *spec.attributes, "active_from", "active_to"
    )


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing topics from all valid lines and return the dimension with new rows flagged."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [TOPICS])
    add_topics(warehouse, TIMESHEET.valid(source.read(WORK_LOG)))
    stored_id = when(~col("is_new"), col("topic_id")).alias("stored_id")
    return _publish_and_flag_new_rows(warehouse, TOPICS).select(
        "topic_name", "topic_id", stored_id, "is_new"
    )


def load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing work dates from all valid lines and return the dimension with new rows flagged."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [DATES])
    add_dates(warehouse, TIMESHEET.valid(source.read(WORK_LOG)))
    dates = _publish_and_flag_new_rows(warehouse, DATES)
    return dates.select(
        "calendar_date", "date_id", "cal_year", "cal_month", "cal_day", "is_new"
    )


def load_work_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the missing combinations of amounts, rate version and text from new lines."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [WORKS_INFO, STANDARD_POINTS, LOAD_INFO])
    lines = state.filter_after_watermark(
        TIMESHEET.valid(source.read(WORK_LOG)),
        state.work_marks(warehouse.read(LOAD_INFO)),
    )
    add_work_info(warehouse, join_rate_version(lines, warehouse.read(STANDARD_POINTS)))
    return (
        _publish_and_flag_new_rows(warehouse, WORKS_INFO)
        .filter("is_new")
        .select(*UNIQUE_KEYS[WORKS_INFO], "work_id")
    )


def _publish_and_flag_new_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    published_folders, (_, added_folders) = warehouse.folders(
        table, published=True
    ), warehouse.pending_folders(table)
    warehouse.publish()
    existing_rows = warehouse.read(table, published_folders).withColumn(
        "is_new", lit(False)
    )
    return existing_rows.unionByName(
        warehouse.read(table, added_folders).withColumn("is_new", lit(True))
    )
