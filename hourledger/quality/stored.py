"""Data quality checks for the stored warehouse: constraints that Parquet does not enforce, and SCD2 integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from hourledger.operators.asof import asof_join
from hourledger.operators.constraints import (
    ColumnRule,
    list_violations,
    find_orphan_keys,
    find_duplicate_keys,
    filter_duplicate_candidates,
    drop_null_keys,
)
from hourledger.operators.keyed import union_all
from hourledger.operators.ordering import day_slices, with_lag
from hourledger.operators.scd2 import merge_validity_intervals
from hourledger.operators.summaries import count_rows
from hourledger.plans.dimensions import RATES, STAFF, VersionedDimension
from hourledger.schemas import (
    DATES,
    EMPLOYEES,
    FACTS,
    FOREIGN_KEYS,
    RATE_SNAPSHOTS,
    STAFF_SNAPSHOTS,
    STANDARD_POINTS,
    STAR_TABLES,
    TOPICS,
    UNIQUE_KEYS,
    WORKS_INFO,
    Table,
)
from hourledger.sources.folder import Tables, TableSource
from hourledger.sources.store import publish_table
from hourledger.sources.warehouse import open_tables
from hourledger.star import Star

# Length and range constraints of the star schema. In addition, active_to is the only nullable column.
MAX_LENGTHS = {
    "service_number": 10,
    "employee_name": 50,
    "position_name": 50,
    "standard_id": 20,
    "topic_name": 50,
}
RANGES = {
    EMPLOYEES: {"active_from": ">= DATE '2000-01-01'"},
    STANDARD_POINTS: {
        "ratio": "> 0",
        "active_from": ">= DATE '2000-01-01'",
        "active_to": ">= DATE '2000-01-01'",
    },
    TOPICS: {},
    DATES: {
        "cal_year": "> 2000",
        "cal_month": "BETWEEN 1 AND 12",
        "cal_day": "BETWEEN 1 AND 31",
    },
    WORKS_INFO: {"amount_sheets": ">= 0", "amount_hours": ">= 0"},
    FACTS: {"standard_hours": ">= 0"},
}

# Uniqueness is not enforced for these keys, but duplicates make a snapshot or version history ambiguous.
EXPECTED_KEYS = {
    EMPLOYEES: ("service_number", "active_from"),
    STANDARD_POINTS: ("standard_id", "active_from"),
    STAFF_SNAPSHOTS: ("snapshot_date", "service_number"),
    RATE_SNAPSHOTS: ("snapshot_date", "standard_id"),
}

DUPLICATE_KEYS = Table(
    "quarantine", "repeated_keys", "table_name string, key_value string, copies bigint"
)


def column_rules(table: Table) -> list[ColumnRule]:
    """Return the not-null, length and range rules for a star schema table."""
    range_checks = {
        column: f"{column} {condition}" for column, condition in RANGES[table].items()
    }
    return [
        ColumnRule(
            column,
            MAX_LENGTHS.get(column),
            range_checks.get(column),
            optional=column == "active_to",
            null_only=True,
        )
        for column in table.columns
    ]


def _find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return find_duplicate_keys(
        filter_duplicate_candidates(df, key_cols) if "work_text" in key_cols else df,
        key_cols,
    )


def find_foreign_key_violations(
    source: TableSource, child_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Run ``find_orphan_keys`` on the given rows of each child table and tag the results with ``child_table``."""
    return union_all(
        find_orphan_keys(
            df,
            {parent.id_column: source.read(parent) for parent in FOREIGN_KEYS[child]},
        ).select(lit(child.name).alias("child_table"), "*")
        for child, df in child_dfs.items()
    )


def check_stored_rows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count total rows and rows violating a not-null, length or range rule in each star schema table."""
    source = open_tables(spark, tables)
    row_counts = count_rows(
        {table.name: source.read(table) for table in STAR_TABLES},
        "table_name",
        "checked_rows",
    )
    violations = union_all(
        list_violations(source.read(table), column_rules(table), table.name)
        for table in STAR_TABLES
    )
    invalid_counts = violations.groupBy("table_name").agg(
        count_distinct("row_id").alias("invalid_rows"),
        F.min("row_id").alias("first_row_id"),
    )
    return row_counts.join(invalid_counts, "table_name", "left").fillna(
        0, "invalid_rows"
    )


def check_references(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report orphan keys and the rows that reference them for the star schema's five foreign keys."""
    source = open_tables(spark, tables)
    return find_foreign_key_violations(
        source, {child: source.read(child) for child in FOREIGN_KEYS}
    )


def check_unique_keys(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write the duplicate values of every key that should be unique, and return a summary per table."""
    source = open_tables(spark, tables)
    table_keys = UNIQUE_KEYS | EXPECTED_KEYS
    non_null_dfs = {
        table: drop_null_keys(source.read(table), key_cols)
        for table, key_cols in table_keys.items()
    }
    duplicates = union_all(
        _find_duplicate_keys(df, table_keys[table]).select(
            lit(table.name).alias("table_name"),
            to_json(struct(*table_keys[table])).alias("key_value"),
            "copies",
        )
        for table, df in non_null_dfs.items()
    )
    duplicate_counts = (
        publish_table(DUPLICATE_KEYS, duplicates, output_dir)
        .groupBy("table_name")
        .agg(
            count("*").alias("repeated_keys"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
        )
    )
    row_counts = count_rows(
        {table.name: df for table, df in non_null_dfs.items()},
        "table_name",
        "checked_rows",
    )
    return row_counts.join(duplicate_counts, "table_name", "left").fillna(0)


def check_version_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find gaps, overlaps, reversed or empty intervals and unchanged versions in both SCD2 dimensions."""
    source = open_tables(spark, tables)
    return union_all(
        _history_problems(source.read(dimension.table), dimension)
        for dimension in (STAFF, RATES)
    )


def _history_problems(versions: DataFrame, dimension: VersionedDimension) -> DataFrame:
    spec = dimension.versioning
    start = col("active_from")
    end = col("active_to")
    previous_end = col("previous.active_to")
    attributes = struct(*spec.attributes)
    with_previous = with_lag(
        versions,
        "previous",
        struct(end, attributes.alias("attributes")),
        spec.keys,
        day_slices("active_from", spec.version_id),
        ["active_from", spec.version_id],
    )
    interval_problem = when(end < start, "reversed").when(end == start, "empty")
    sequence_problem = (
        when(isnull("previous"), None)
        .when(previous_end < start, "gap")
        .when(previous_end.isNull() | (previous_end > start), "overlap")
        .when(col("previous.attributes") == attributes, "unchanged")
    )
    return with_previous.select(
        lit(dimension.table.name).alias("table_name"),
        col(spec.version_id).alias("version_id"),
        explode(array(interval_problem, sequence_problem)).alias("problem"),
        col(spec.keys[0]).alias("natural_key"),
    ).dropna(subset="problem")


def work_outside_validity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report hours booked outside the validity intervals of the employee or the rate-card point."""
    star = Star.at(spark, tables)
    daily_by_point = (
        star.joined(star.dates, star.amounts, star.points)
        .groupBy("standard_id", "calendar_date")
        .agg(F.sum("standard_hours").alias("hours"), count("*").alias("entries"))
    )

    def summarize_violations(
        kind: str, daily_totals: DataFrame, table: Table, key_col: str
    ) -> DataFrame:
        intervals = merge_validity_intervals(star.source.read(table), [key_col])
        joined = asof_join(
            daily_totals,
            intervals,
            [key_col],
            "calendar_date",
            "span_to",
            "span_from",
            "left",
        )
        return (
            joined.filter(
                isnull("span_from") | (col("calendar_date") >= col("span_to"))
            )
            .groupBy(lit(kind).alias("kind"), col(key_col).alias("natural_key"))
            .agg(
                F.sum("entries").alias("entries"),
                F.sum("hours").alias("hours"),
                F.min("calendar_date").alias("first_date"),
                F.max("calendar_date").alias("last_date"),
            )
        )

    daily_by_employee = star.totals("service_number", "calendar_date")
    return summarize_violations(
        "employee", daily_by_employee, EMPLOYEES, "service_number"
    ).unionByName(
        summarize_violations("standard", daily_by_point, STANDARD_POINTS, "standard_id")
    )
