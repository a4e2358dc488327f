"""Forecast hours per topic using an exponentially weighted median of its monthly totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from hourledger.functions.dates import month_offset, months_back
from hourledger.sources.folder import Tables
from hourledger.star import Star

FORECAST_START = date(2024, 10, 1)
HORIZON_MONTHS = 3
MONTHLY_DECAY = 0.7  # weight of each month relative to the following month


def forecast_topic_hours(
    spark: SparkSession, tables: Tables, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each topic's hours for the quarter beginning in ``start``'s month, using only earlier facts.

    The forecast is the recency-weighted median of monthly totals since the topic's first entry, including inactive
    months. It minimizes absolute error and is robust to outliers from mistyped amounts. Non-finite hours are
    excluded from the fit. Each row also includes the actual hours and, as a baseline, the hours of the last
    month before the forecast period.
    """
    star = Star.at(spark, tables)
    hours, age = col("standard_hours"), col("age")
    # Sum as decimals so the result is order-independent. Only values that overflow the type are summed as doubles.
    decimal_hours = hours.try_cast("decimal(24, 6)")
    overflow_hours = when(
        decimal_hours.isNull() & (hours < float("inf")), hours
    ).otherwise(0.0)
    finite_total = coalesce(F.sum(decimal_hours).cast("double"), lit(0.0)) + F.sum(
        overflow_hours
    )
    monthly = (
        star.facts.join(star.dates, "date_id")
        .groupBy("topic_id", months_back(start, col("calendar_date")).alias("age"))
        .agg(F.sum(hours).alias("hours"), finite_total.alias("finite"))
    )

    topic_window = Window.partitionBy("topic_id")
    weight = when(
        (age > 0) & (col("finite") < float("inf")), F.pow(MONTHLY_DECAY, age - 1)
    )
    total_weight = (1 - F.pow(MONTHLY_DECAY, F.max(age).over(topic_window))) / (
        1 - MONTHLY_DECAY
    )
    cumulative_weight = F.sum(weight).over(topic_window.orderBy(desc("finite"), age))
    monthly = monthly.withColumn(
        "is_typical", weight.isNotNull() & (cumulative_weight >= total_weight / 2)
    )

    def sum_actual_hours(months_ago: int) -> Column:
        return coalesce(F.sum(when(age == months_ago, col("hours"))), lit(0.0))

    def build_month_forecast(months_ahead: int) -> Column:
        return struct(
            lit(month_offset(start, months_ahead)).alias("month_start"),
            sum_actual_hours(-months_ahead).alias("actual_hours"),
            sum_actual_hours(1).alias("baseline_hours"),
            F.max(when(col("is_typical"), col("finite")).otherwise(0.0)).alias(
                "forecast_hours"
            ),
        )

    quarter = when(
        F.max(age) > 0, array(*map(build_month_forecast, range(HORIZON_MONTHS)))
    )
    forecasts = monthly.groupBy("topic_id").agg(quarter.alias("quarter"))
    return forecasts.join(star.topics, "topic_id").select("topic", inline("quarter"))
