"""Incrementally aggregate standard hours as timesheet rows and rates arrive. Late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    last,
    lit,
    max_by,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hourledger.forms import TIMESHEET
from hourledger.functions.values import is_blank, is_positive
from hourledger.plans.pricing import sum_by_month
from hourledger.schemas import EMPLOYEES, RATE_SNAPSHOTS, STANDARD_POINTS, WORK_LOG
from hourledger.session import materialize
from hourledger.sources.folder import FolderSource, TableSource
from hourledger.sources.store import Store
from hourledger.streaming.backfill import backfill
from hourledger.streaming.sinks import KeyedTable, build_store_writer

MONTHLY_HOURS = KeyedTable(
    "monthly_hours",
    "topic string, position_name string, year int, month int, hours double, entries bigint",
    ("topic", "position_name", "year", "month"),
)
POINT_DAYS = KeyedTable(
    "point_days",
    "standard_point string, day date, entries bigint, sheets double, new_ratio double",
    ("standard_point", "day"),
)
PIECEWORK_TOTALS = KeyedTable(
    "piecework_totals",
    "standard_point string, month_start date, entries bigint, unpriced_entries bigint, hours double",
    ("standard_point", "month_start"),
)


def keep_monthly_hours(
    lines: DataFrame, location: str, dimensions: TableSource
) -> DataStreamWriter:
    """Maintain ``MONTHLY_HOURS`` per topic and position by adding each batch's totals to the affected months."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        employees = dimensions.read(EMPLOYEES)
        points = dimensions.read(STANDARD_POINTS)
        deltas = materialize(
            sum_by_month(
                TIMESHEET.valid(batch_df), employees, points, ["topic", "position_name"]
            )
        )
        totals = deltas.unionByName(
            MONTHLY_HOURS.read(store, deltas.select(*MONTHLY_HOURS.keys))
        )
        totals = totals.groupBy(*MONTHLY_HOURS.keys).agg(
            F.sum("hours").alias("hours"), F.sum("entries").alias("entries")
        )
        MONTHLY_HOURS.upsert(store, totals)

    return build_store_writer(lines, location, merge_batch)


def keep_piecework_totals(
    lines: DataFrame, rates: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain ``PIECEWORK_TOTALS`` per standard point and month, repricing when a rate arrives late.

    Both streams are aggregated to one row per point and day, with the sheet total and any ratio effective from that
    day. Each batch recomputes the affected points from these aggregates, so raw history is never rescanned.
    """
    piecework = lines.filter(is_positive("amount_sheets")).selectExpr(
        "standard_point", "work_date AS day", "amount_sheets"
    )
    valid_rates = rates.filter(is_positive("ratio")).selectExpr(
        "standard_id AS standard_point",
        "last_update_date AS day",
        "ratio",
        "rate_row_id",
    )
    daily_totals = (
        piecework.unionByName(valid_rates, allowMissingColumns=True)
        .filter(~is_blank("standard_point") & col("day").isNotNull())
        .groupBy(*POINT_DAYS.keys)
        .agg(
            count("amount_sheets").alias("entries"),
            F.sum("amount_sheets").alias("sheets"),
            max_by("ratio", "rate_row_id").alias("new_ratio"),
        )
    )

    def recompute_totals(store: Store, batch_df: DataFrame) -> None:
        affected_points = POINT_DAYS.upsert(store, batch_df).select("standard_point")
        effective_ratio = last("new_ratio", ignorenulls=True).over(
            Window.partitionBy("standard_point").orderBy("day")
        )
        totals = (
            POINT_DAYS.read(store, affected_points)
            .withColumn("ratio", effective_ratio)
            .filter(col("entries") > 0)
            .groupBy("standard_point", trunc("day", "month").alias("month_start"))
            .agg(
                F.sum("entries").alias("entries"),
                F.sum(when(isnull("ratio"), col("entries")).otherwise(0)).alias(
                    "unpriced_entries"
                ),
                coalesce(F.sum(col("sheets") * col("ratio")), lit(0.0)).alias("hours"),
            )
        )
        PIECEWORK_TOTALS.upsert(store, totals)

    return build_store_writer(daily_totals, location, recompute_totals)


def stream_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the work log against the stored dimensions and return the monthly hours."""
    source = FolderSource(spark, data_dir)
    return MONTHLY_HOURS.read(
        backfill(partial(keep_monthly_hours, dimensions=source), source, WORK_LOG)
    )


def stream_rate_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the work log and rate snapshots together and return the piecework totals."""
    return PIECEWORK_TOTALS.read(
        backfill(
            keep_piecework_totals,
            FolderSource(spark, data_dir),
            WORK_LOG,
            RATE_SNAPSHOTS,
        )
    )
