"""Reports on standard hours over the full history: totals, rankings and time series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    posexplode,
    sequence,
    unix_date,
    when,
    year,
)

from hourledger.functions.values import is_positive
from hourledger.operators.keyed import latest_per_key
from hourledger.operators.ordering import top_per_group
from hourledger.operators.summaries import explode_grains
from hourledger.schemas import RATE_SNAPSHOTS
from hourledger.sources.delivery import latest_snapshot
from hourledger.sources.folder import Tables
from hourledger.star import Star

ROLLUP_GRAINS = {
    "topic_month": ("topic", "month_start"),
    "position_month": ("position_name", "month_start"),
    "topic": ("topic",),
    "position": ("position_name",),
    "month": ("month_start",),
    "total": (),
}
FULL_WEEK_HOURS = 40


def hours_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate hours, entries and exact distinct employee counts by topic and by position, per month and overall."""
    dimension_cols = ["topic", "position_name", "month_start"]
    totals = Star.at(spark, tables).totals("service_number", *dimension_cols)
    return (
        totals.select(
            explode_grains(ROLLUP_GRAINS, dimension_cols),
            "service_number",
            "hours",
            "entries",
        )
        .groupBy("grain", *dimension_cols)
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("entries").alias("entries"),
            count_distinct("service_number").alias("employees"),
        )
    )


def top_employees_per_topic(
    spark: SparkSession, tables: Tables, places: int = 3
) -> DataFrame:
    """Return the top employees per topic and month, ranked by rounded hours to ignore floating-point error."""
    group_cols = ["topic", "month_start"]
    totals = Star.at(spark, tables).totals(*group_cols, "service_number")
    top_employees = top_per_group(
        totals,
        "place",
        group_cols,
        [F.round("hours", 6).desc(), "service_number"],
        places,
    )
    return top_employees.select(*group_cols, "place", "service_number", "hours")


def employee_hours_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return gap-filled monthly hours per employee, with the prior month, three-month moving average and YTD total.

    The windows run over one pre-aggregated row per employee and month, regardless of the number of fact rows.
    """
    employee_window = Window.partitionBy("service_number").orderBy("month_start")
    ytd_window = Window.partitionBy("service_number", year("month_start")).orderBy(
        "month_start"
    )
    fill_until = coalesce(
        add_months(lead("month_start").over(employee_window), -1), "month_start"
    )
    exploded_months = posexplode(
        sequence("month_start", "until", expr("INTERVAL 1 MONTH"))
    )
    return (
        Star.at(spark, tables)
        .totals("service_number", "month_start")
        .withColumn("until", fill_until)
        .select(
            "service_number",
            "hours",
            exploded_months.alias("idle_months", "month_start"),
        )
        .withColumn("hours", when(col("idle_months") == 0, col("hours")).otherwise(0.0))
        .select(
            "service_number",
            "month_start",
            "hours",
            lag("hours").over(employee_window).alias("previous_hours"),
            avg("hours")
            .over(employee_window.rowsBetween(-2, 0))
            .alias("mean_3_months"),
            F.sum("hours").over(ytd_window).alias("year_to_date"),
        )
    )


def weekly_overload(
    spark: SparkSession, tables: Tables, limit: float = FULL_WEEK_HOURS
) -> DataFrame:
    """Find the days on which an employee's rolling seven-day hours exceed ``limit``, by default a full working week."""
    rolling_window = (
        Window.partitionBy("service_number")
        .orderBy(unix_date("calendar_date"))
        .rangeBetween(-6, 0)
    )
    return (
        Star.at(spark, tables)
        .totals("service_number", "calendar_date")
        .select(
            "service_number",
            "calendar_date",
            col("hours").alias("day_hours"),
            F.sum("hours").over(rolling_window).alias("week_hours"),
            count("*").over(rolling_window).cast("int").alias("days_worked"),
        )
        .filter(col("week_hours") > limit + 0.000001)
    )


def rate_change_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare booked piecework hours per topic with the hours repriced using the latest rate card.

    Entries whose point is missing from that rate card count as unpriced and keep their booked hours.
    """
    star = Star.at(spark, tables)
    valid_rates = latest_snapshot(star.source.read(RATE_SNAPSHOTS)).filter(
        is_positive("ratio")
    )
    latest_rates = latest_per_key(
        valid_rates, ["standard_id"], ["last_update_date", "rate_row_id"]
    )
    piecework = (
        star.joined(star.amounts.filter(col("amount_sheets") != 0), star.points)
        .groupBy("topic_id", "standard_id")
        .agg(
            count("*").alias("entries"),
            F.sum("amount_sheets").alias("sheets"),
            F.sum("standard_hours").alias("hours"),
        )
    )
    return (
        piecework.join(
            latest_rates.select("standard_id", "ratio"), "standard_id", "left"
        )
        .groupBy("topic_id")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum(when(isnull("ratio"), col("entries")).otherwise(0)).alias(
                "unpriced_entries"
            ),
            F.sum("hours").alias("booked_hours"),
            F.sum(coalesce(col("sheets") * col("ratio"), "hours")).alias(
                "repriced_hours"
            ),
        )
        .join(star.topics, "topic_id")
        .select(
            "topic", "entries", "unpriced_entries", "booked_hours", "repriced_hours"
        )
    )
