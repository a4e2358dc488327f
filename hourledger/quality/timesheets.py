"""Data quality checks for timesheets: duplicate entries, late or missing submissions, and outliers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    floor,
    lead,
    least,
    lit,
    weekday,
    when,
)

from hourledger.defaults import REPORT_DATE, RUN_DATE
from hourledger.forms import ENTRY
from hourledger.functions.values import is_blank, is_positive
from hourledger.operators.constraints import filter_duplicate_candidates
from hourledger.operators.quantiles import (
    with_cumulative_weights,
    exact_quantiles,
    quantile,
)
from hourledger.operators.scd2 import is_open
from hourledger.schemas import EMPLOYEES, STAFF_SNAPSHOTS, WORK_LOG
from hourledger.session import materialize
from hourledger.sources.delivery import latest_snapshot
from hourledger.sources.folder import Tables
from hourledger.sources.warehouse import open_tables

LATE_AFTER_DAYS = 7


def duplicate_entries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate entries within a file or across files. Loads do not deduplicate them."""
    return (
        filter_duplicate_candidates(open_tables(spark, tables).read(WORK_LOG), ENTRY)
        .groupBy(*ENTRY)
        .agg(
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
        )
        .filter(col("copies") > 1)
        .select(
            "first_log_id",
            "last_log_id",
            "service_number",
            "work_date",
            "copies",
            "files",
        )
    )


def reporting_delay(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize the days from work date to receipt per file. Late-arriving entries are the ones watermarks drop."""
    delay = col("delay")
    entry_count = col("count")
    delay_counts = (
        open_tables(spark, tables)
        .read(WORK_LOG)
        .dropna(subset="work_date")
        .groupBy("source_file", datediff("received_on", "work_date").alias("delay"))
        .count()
    )
    return (
        with_cumulative_weights(delay_counts, ["source_file"], "delay", "count")
        .groupBy("source_file")
        .agg(
            F.sum(entry_count).alias("entries"),
            F.sum(when(delay > LATE_AFTER_DAYS, entry_count).otherwise(0)).alias(
                "late_entries"
            ),
            F.sum(when(delay < 0, entry_count).otherwise(0)).alias("future_entries"),
            quantile("delay", 0.5).alias("median_days"),
            quantile("delay", 0.95).alias("p95_days"),
        )
    )


def missing_timesheets(
    spark: SparkSession,
    tables: Tables,
    first_day: date = REPORT_DATE,
    run_date: date = RUN_DATE,
    min_days: int = 5,
) -> DataFrame:
    """Find gaps of at least ``min_days`` working days in the timesheets of current employees.

    The period runs from ``first_day`` (inclusive) to ``run_date`` (exclusive). Working days are indexed
    consecutively, skipping weekends, so gaps are found by comparing indexes without building a calendar per employee.
    """
    source = open_tables(spark, tables)
    anchor_monday = lit(first_day - timedelta(days=first_day.weekday()))

    def to_workday_index(day: Column) -> Column:
        return (
            floor(datediff(day, anchor_monday) / 7) * 5 + least(weekday(day), lit(5))
        ).cast("int")

    def from_workday_index(index: Column) -> Column:
        return date_add(anchor_monday, (index + floor(index / 5) * 2).cast("int"))

    employed = (
        source.read(EMPLOYEES).filter(is_open()).select("service_number").distinct()
    )
    snapshot_employees = (
        latest_snapshot(source.read(STAFF_SNAPSHOTS))
        .select("service_number")
        .distinct()
    )
    current_employees = employed.join(snapshot_employees, "service_number")
    work_date = col("work_date")
    booked_days = (
        source.read(WORK_LOG)
        .filter(
            (work_date >= first_day) & (work_date < run_date) & (weekday(work_date) < 5)
        )
        .select(
            "service_number",
            to_workday_index(work_date).alias("number"),
            lit(False).alias("continues"),
        )
        .distinct()
    )
    bounds = array(
        to_workday_index(lit(first_day)) - 1, to_workday_index(lit(run_date))
    )
    sentinels = current_employees.select(
        "service_number", explode(bounds).alias("number"), lit(True).alias("continues")
    )
    window = Window.partitionBy("service_number").orderBy("number")
    index = col("number")
    next_index = col("following")
    return (
        booked_days.unionByName(sentinels)
        .withColumns(
            {
                "following": lead(index).over(window),
                "continues": first("continues").over(window),
            }
        )
        .filter(col("continues") & (next_index - index > min_days))
        .select(
            "service_number",
            from_workday_index(index + 1).alias("first_day"),
            from_workday_index(next_index - 1).alias("last_day"),
            (next_index - index - 1).alias("missing_days"),
        )
    )


def unusual_entries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find piecework entries whose sheet count exceeds Q3 + 3 * IQR for their rate-card point.

    The interquartile range (IQR) is clamped to a minimum of one sheet.
    """
    piecework = (
        open_tables(spark, tables)
        .read(WORK_LOG)
        .filter(is_positive("amount_sheets") & ~is_blank("standard_point"))
        .select("log_id", "standard_point", "amount_sheets")
    )
    quartiles = exact_quantiles(
        piecework, ["standard_point"], "amount_sheets", {"q1": 0.25, "q3": 0.75}
    )
    fences = materialize(
        quartiles.selectExpr(
            "standard_point", "q3 + 3 * greatest(q3 - q1, 1) AS upper_fence"
        )
    )
    outliers = piecework.join(fences, "standard_point").filter(
        col("amount_sheets") > col("upper_fence")
    )
    return outliers.select(*piecework.columns, "upper_fence")
