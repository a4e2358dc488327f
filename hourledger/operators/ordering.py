"""Running totals, ranks and lags over groups that may be too large for one task.

A standard window sorts an entire group in one task. Here the caller also passes ``slices``: expressions that split
the sort order into contiguous ranges. Each slice is windowed independently, and a summary with one row per
slice carries state across slice boundaries. Keys must not be null, and ``order`` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    when,
)

from hourledger.session import materialize

Columns = Sequence[Column | str]


def id_slice(column: str) -> Column:
    """Return a slice expression for unique integers, with at most 65,536 rows per slice."""
    return shiftright(column, 16)


def day_slices(date_col: str, id_col: str) -> Columns:
    """Return slice expressions for ordering by date, then unique id: one slice per day and range of 16 million ids."""
    return [date_col, shiftright(id_col, 24)]


def magnitude_slice(column: str) -> Column:
    """Return a log-scale slice expression for finite numbers. Values far from zero share a slice only within 0.1%."""
    return floor(signum(column) * log1p(F.abs(column)) * 1000)


def with_running_total(
    rows: DataFrame,
    weight: Column,
    keys: Sequence[str],
    slices: Columns,
    order: Columns,
) -> DataFrame:
    """Add ``cumulative``, the sum of ``weight`` up to and including each row, and the group's ``total``."""
    sliced = rows.withColumn("_slice", struct(*slices))
    slice_keys = [*keys, "_slice"]
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *slice_keys,
            _preceding_slices_weight(keys),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("total")
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("_within", F.sum(weight).over(running_window))
        .join(offsets, slice_keys)
        .select(
            *rows.columns,
            (col("_carried") + col("_within")).alias("cumulative"),
            "total"
        )
    )


def _preceding_slices_weight(keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_weight").over(preceding_window), lit(0)).alias("_carried")


def with_rank(
    rows: DataFrame, name: str, keys: Sequence[str], slices: Columns, order: Columns
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_total(rows, lit(1), keys, slices, order)
    return counted.select(*rows.columns, col("cumulative").alias(name))


def with_sorted_row_numbers(
    rows: DataFrame, name: str, keys: Sequence[str], order: Columns
) -> DataFrame:
    """Like ``with_rank``, but use a sort's range partitions as slices, for orders with no natural ones (e.g. text).

    Partition boundaries may differ each time Spark sorts, so the sorted rows are materialized before counting.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*keys, *order).withColumns(position_cols))
    slice_keys = [*keys, "_slice"]
    offsets = materialize(
        sorted_rows.groupBy(*slice_keys)
        .agg(count("*").alias("_weight"), F.min("_place").alias("_first_place"))
        .select(*slice_keys, "_first_place", _preceding_slices_weight(keys))
    )
    row_number = col("_carried") + col("_place") - col("_first_place") + 1
    return sorted_rows.join(offsets, slice_keys).select(
        *rows.columns, row_number.alias(name)
    )


def with_lag(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    slices: Columns,
    order: Sequence[str],
) -> DataFrame:
    """Add the previous row's ``value`` within each group, or null for the first row."""
    sliced = rows.withColumn("_slice", struct(*slices))
    slice_keys = [*keys, "_slice"]
    boundary_values = (
        sliced.groupBy(*slice_keys)
        .agg(max_by(value, struct(*order)).alias("_last"))
        .select(
            *slice_keys,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_slice"))
            .alias("_carried")
        )
    )
    window = Window.partitionBy(*slice_keys).orderBy(*order)
    previous = when(F.row_number().over(window) == 1, col("_carried")).otherwise(
        lag(value).over(window)
    )
    return sliced.join(boundary_values, slice_keys).select(
        *rows.columns, previous.alias(name)
    )


def top_per_group(
    rows: DataFrame, name: str, keys: Sequence[str], order: Columns, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their rank. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= limit)
