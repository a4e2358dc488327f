"""Price timesheet lines using the position and rate effective on the work date.

``extra_keys`` lists additional join keys between lines and dimension versions, such as the branch.
``probe`` holds the original input lines, used to detect skewed keys without recomputing the pricing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lit,
    month,
    when,
    year,
)

from hourledger.forms import TIMESHEET
from hourledger.functions.values import standard_hours
from hourledger.operators.asof import asof_join
from hourledger.operators.joins import lookup_join, bloom_prefilter
from hourledger.schemas import EMPLOYEES, STANDARD_POINTS, WORK_LOG
from hourledger.sources.folder import Tables
from hourledger.sources.warehouse import open_tables
from hourledger.star import EMPLOYEE

LOADED = "loaded"


def join_employee_version(
    lines: DataFrame,
    employees: DataFrame,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """As-of join each line to the employee version effective on its work date."""
    return asof_join(
        lines,
        employees,
        [*extra_keys, "service_number"],
        "work_date",
        "emp_id",
        how=how,
        probe=probe,
    )


def join_rate_version(
    lines: DataFrame,
    standard_points: DataFrame,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """As-of join each line to its rate, adding ``standard_point_id``, ``ratio`` and ``standard_hours``."""
    rate_key = col("standard_id").alias("standard_point")
    rates = standard_points.select(
        *extra_keys, rate_key, "standard_point_id", "ratio", "active_from"
    )
    joined = asof_join(
        lines,
        rates,
        [*extra_keys, "standard_point"],
        "work_date",
        "standard_point_id",
        how=how,
    )
    return joined.drop("active_from").withColumn("standard_hours", standard_hours())


def match_versions(
    lines: DataFrame,
    employees: DataFrame,
    standard_points: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left join lines to their rate, ``emp_id`` and ``position_name``. Use ``is_matched`` to select full matches."""
    versions = employees.select(
        *extra_keys, "service_number", "emp_id", "position_name", "active_from"
    )
    return join_employee_version(
        join_rate_version(lines, standard_points, "left", extra_keys),
        versions,
        "left",
        extra_keys,
        lines,
    ).drop("active_from")


def is_matched() -> Column:
    return col("emp_id").isNotNull() & col("standard_point_id").isNotNull()


def find_unmatched_candidates(priced: DataFrame, employees: DataFrame) -> DataFrame:
    """Return all lines missing a rate or employee version, without shuffling the lines.

    ``priced`` is the output of a left ``join_rate_version``. The result may include a few false positives.
    """
    hire_dates = employees.groupBy("service_number").agg(
        F.min("active_from").alias("hired")
    )

    def filter_not_hired(df: DataFrame) -> DataFrame:
        return df.join(hire_dates, "service_number", "left").filter(
            "hired IS NULL OR work_date < hired"
        )

    keys = priced.select("service_number", "work_date")
    unmatched_staff = filter_not_hired(
        keys.groupBy("service_number").agg(F.min("work_date").alias("work_date"))
    )
    unmatched_keys = filter_not_hired(
        bloom_prefilter(keys, unmatched_staff, ["service_number"]).distinct()
    )
    has_rate = col("standard_point_id").isNotNull()
    return priced.filter(~has_rate).unionByName(
        bloom_prefilter(priced.filter(has_rate), unmatched_keys, keys.columns)
    )


def with_outcome(
    lines: DataFrame,
    employees: DataFrame,
    standard_points: DataFrame,
    extra_keys: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``outcome``: ``loaded`` if a line has an employee and a rate version, else the first rejection reason."""
    hire_dates = employees.groupBy(*extra_keys, "service_number").agg(
        F.min("active_from").alias("_hired")
    )
    rate_key = col("standard_id").alias("standard_point")
    rate_start_dates = standard_points.groupBy(*extra_keys, rate_key).agg(
        F.min("active_from").alias("_launched")
    )
    outcome = (
        when(isnull("_hired"), "unknown_employee")
        .when(col("work_date") < col("_hired"), "before_hire")
        .when(isnull("_launched"), "unknown_standard")
        .when(col("work_date") < col("_launched"), "before_standard")
        .otherwise(LOADED)
    )
    probe = lines if probe is None else probe
    joined = lookup_join(
        lines, rate_start_dates, [*extra_keys, "standard_point"], "left", probe=probe
    )
    joined = lookup_join(
        joined, hire_dates, [*extra_keys, "service_number"], "left", probe=probe
    )
    return joined.select(*lines.columns, outcome.alias("outcome"))


def sum_by_month(
    lines: DataFrame,
    employees: DataFrame,
    standard_points: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Aggregate ``hours`` and ``entries`` by year, month and ``group_cols`` (topic and employee version columns).

    Lines missing an employee or rate version are dropped. The rest are priced and pre-aggregated by day, so only
    narrow daily totals are shuffled for the join with employees, the larger of the two dimensions.
    """
    daily_keys = ["service_number", "work_date", "topic"]
    daily_totals = (
        join_rate_version(
            lines.select(
                *daily_keys, "standard_point", "amount_sheets", "amount_hours"
            ),
            standard_points,
        )
        .groupBy(*daily_keys)
        .agg(F.sum("standard_hours").alias("hours"), count("*").alias("entries"))
    )
    return (
        join_employee_version(daily_totals, employees, probe=lines)
        .groupBy(
            *group_cols,
            year("work_date").alias("year"),
            month("work_date").alias("month")
        )
        .agg(F.sum("hours").alias("hours"), F.sum("entries").alias("entries"))
    )


def monthly_hours(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute standard hours per employee, topic and month directly from the valid lines of the raw work log.

    A mid-month promotion splits that month by position. Work after termination counts under the last position.
    """
    source = open_tables(spark, tables)
    lines = TIMESHEET.valid(source.read(WORK_LOG))
    return sum_by_month(
        lines,
        source.read(EMPLOYEES),
        source.read(STANDARD_POINTS),
        [*EMPLOYEE, "topic"],
    )


def position_on_work_date(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each raw line's employee version as of its work date, the version's age and whether it had expired."""
    source = open_tables(spark, tables)
    lines = source.read(WORK_LOG).select("log_id", "service_number", "work_date")
    is_expired = coalesce(col("active_to") <= col("work_date"), lit(False))
    return join_employee_version(lines, source.read(EMPLOYEES), "left").select(
        "log_id",
        "emp_id",
        "position_name",
        datediff("work_date", "active_from").alias("days_in_version"),
        when(col("emp_id").isNotNull(), is_expired).alias("after_end"),
    )
