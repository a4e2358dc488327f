"""Data quality checks for raw input rows that the loads will reject, skip or miss."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    lower,
    min_by,
    replace,
    struct,
    when,
)

from hourledger.defaults import RUN_DATE
from hourledger.forms import FORMS, STAFF_LIST, TIMESHEET
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import latest_per_key, union_all
from hourledger.operators.scd2 import is_open
from hourledger.operators.similarity import edit_distance_join
from hourledger.plans import state
from hourledger.plans.dimensions import RATES, STAFF, VersionedDimension
from hourledger.plans.pricing import LOADED, with_outcome
from hourledger.plans.staging import VIOLATIONS
from hourledger.schemas import (
    EMPLOYEES,
    LOAD_INFO,
    STAFF_SNAPSHOTS,
    STANDARD_POINTS,
    WORK_LOG,
    Table,
)
from hourledger.session import materialize
from hourledger.sources.delivery import latest_snapshot, get_snapshot_as_of
from hourledger.sources.folder import Tables
from hourledger.sources.store import publish_table
from hourledger.sources.warehouse import open_tables
from hourledger.star import EMPLOYEE

UNLOADED_WORK = Table("quarantine", "unloaded_work", f"{WORK_LOG.ddl}, outcome string")


def validate_inputs(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write and return all not-null, length and range violations in the three raw inputs."""
    source = open_tables(spark, tables)
    return publish_table(
        VIOLATIONS,
        union_all(form.violations(source.read(form.table)) for form in FORMS),
        output_dir,
    )


def reconcile_log_outcomes(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Count lines by source file and load outcome, and write the lines that would not load, with the reason.

    Every line has exactly one outcome, so the counts sum to the work log's row count.
    """
    source = open_tables(spark, tables)
    work_log = source.read(WORK_LOG)
    flagged_df = state.flag_behind_watermark(
        TIMESHEET.valid(work_log), state.work_marks(source.read(LOAD_INFO))
    )
    classified_df = (
        with_outcome(flagged_df, source.read(EMPLOYEES), source.read(STANDARD_POINTS))
        .withColumn(
            "outcome", when(col("is_behind"), "behind_mark").otherwise(col("outcome"))
        )
        .drop("is_behind")
    )
    invalid_df = work_log.filter(~TIMESHEET.is_valid(work_log)).withColumn(
        "outcome", lit("invalid")
    )
    is_loaded = col("outcome") == LOADED
    unloaded_df = publish_table(
        UNLOADED_WORK,
        classified_df.filter(~is_loaded).unionByName(invalid_df),
        output_dir,
    )
    return (
        unloaded_df.unionByName(classified_df.filter(is_loaded))
        .groupBy("source_file", "outcome")
        .agg(count("*").alias("row_count"), F.min("log_id").alias("first_log_id"))
    )


def missing_keys(
    spark: SparkSession, tables: Tables, run_date: date = RUN_DATE
) -> DataFrame:
    """Return employee and rate card keys missing from their snapshot, which a load on ``run_date`` would close.

    An accidental omission is indistinguishable from an employee leaving, so review the result before loading.
    """
    source = open_tables(spark, tables)

    def find_keys_to_close(dimension: VersionedDimension) -> DataFrame:
        (key,) = dimension.versioning.keys
        snapshot = get_snapshot_as_of(source.read(dimension.form.table), run_date)
        open_versions = source.read(dimension.table).filter(is_open())
        open_keys = open_versions.groupBy(key).agg(
            F.min("active_from").alias("open_since")
        )
        missing_df = (
            open_keys.limit(0)
            if snapshot is None
            else open_keys.join(snapshot.select(key).distinct(), key, "left_anti")
        )
        return missing_df.selectExpr(
            f"'{dimension.table.name}' AS table_name",
            f"{key} AS natural_key",
            "open_since",
        )

    return union_all([find_keys_to_close(STAFF), find_keys_to_close(RATES)])


def lost_staff_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return hires, rehires and updates in the latest staff snapshot that the incremental load will miss.

    These changes are dated on or before the employee dimension's watermark.
    """
    source = open_tables(spark, tables)
    employees = source.read(EMPLOYEES)
    watermark = state.get_saved_date(source.read(LOAD_INFO), state.EMPLOYEES_WATERMARK)
    snapshot = STAFF_LIST.valid(latest_snapshot(source.read(STAFF_SNAPSHOTS)))
    employee_status = employees.groupBy("service_number").agg(
        bool_or(is_open()).alias("is_active")
    )
    reason = when(isnull("is_active"), "never_loaded").when(
        col("is_active"), "edit_missed"
    )
    return (
        latest_per_key(
            snapshot, ["service_number"], ["last_update_date", "staff_row_id"]
        )
        .filter(col("last_update_date") <= lit(watermark).cast("date"))
        .join(employee_status, "service_number", "left")
        .join(
            employees.filter(is_open()).select(*EMPLOYEE).distinct(),
            list(EMPLOYEE),
            "left_anti",
        )
        .select(
            *EMPLOYEE,
            "last_update_date",
            reason.otherwise("not_reopened").alias("reason"),
        )
    )


def match_unknown_employees(
    spark: SparkSession, tables: Tables, max_edits: int = 2
) -> DataFrame:
    """Suggest a known employee for each unknown service number in the log, so that its work can be recovered.

    Candidates have the same name, ignoring case and spaces, and a service number within edit distance ``max_edits``.
    """
    source = open_tables(spark, tables)
    employees = source.read(EMPLOYEES)
    employee_cols = ["service_number", "employee_name"]
    normalized_name = replace(lower("employee_name"), lit(" ")).alias("name")
    entry_counts = (
        source.read(WORK_LOG)
        .dropna(subset=employee_cols)
        .groupBy(*employee_cols)
        .agg(count("*").alias("entries"))
    )
    known_df = employees.groupBy("service_number").agg(lit(True).alias("is_known"))
    unknown_df = lookup_join(entry_counts, known_df, ["service_number"], "left").filter(
        isnull("is_known")
    )
    unknown_df = materialize(
        unknown_df.select(*employee_cols, "entries", normalized_name)
    )
    candidates = employees.select(
        normalized_name, col("service_number").alias("candidate")
    )
    candidates = lookup_join(candidates, unknown_df.select("name").distinct(), ["name"])
    suggestions = (
        edit_distance_join(
            unknown_df, candidates, ["name"], "service_number", "candidate", max_edits
        )
        .groupBy("name", "service_number")
        .agg(
            min_by("candidate", struct("edits", "candidate")).alias("suggested_number"),
            F.min("edits").alias("edits"),
            count("*").alias("candidates"),
        )
    )
    result_df = unknown_df.join(suggestions, ["name", "service_number"], "left").fillna(
        0, "candidates"
    )
    return result_df.select(
        *employee_cols, "entries", "suggested_number", "edits", "candidates"
    )
