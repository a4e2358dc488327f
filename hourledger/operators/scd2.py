"""Type 2 slowly changing dimensions: one row per version, valid from ``active_from`` until ``active_to``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lead,
    lit,
    nullif,
    unix_date,
    when,
)

from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import assign_ids
from hourledger.operators.ordering import day_slices, id_slice, with_rank


@dataclass(frozen=True)
class Scd2Spec:
    """Column configuration for merging a full snapshot into an SCD2 dimension."""

    version_id: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    line_id: str
    changed_on: str = "last_update_date"


def is_open() -> Column:
    """Return whether a version has no end date."""
    return col("active_to").isNull()


def is_active_on(as_of: date | Column) -> Column:
    """Return whether a version is valid on ``as_of``. ``active_to`` is exclusive."""
    return (col("active_from") <= as_of) & (is_open() | (col("active_to") > as_of))


def has_nonempty_interval() -> Column:
    """Return whether a version's validity interval is non-empty: it is open, or ends after it starts."""
    return is_open() | (col("active_to") > col("active_from"))


def merge_versions(
    dimension: DataFrame,
    snapshot: DataFrame,
    is_change: Column,
    spec: Scd2Spec,
    run_date: date,
    last_id: int,
) -> DataFrame:
    """Merge a full snapshot into an SCD2 dimension and return the result.

    Open versions whose key is missing from the snapshot are closed on ``run_date``. Each row matching
    ``is_change`` closes its key's open versions on its change date and opens a new one, even if no attribute
    differs. Closed versions are never modified.
    """
    first_change = F.min(when(is_change, col(spec.changed_on)))
    updates = snapshot.groupBy(*spec.keys).agg(
        first_change.alias("_first_change"), lit(True).alias("_listed")
    )
    end = when(col("_listed"), col("_first_change")).otherwise(lit(run_date))
    existing = lookup_join(dimension, updates, spec.keys, "left").withColumn(
        "active_to", coalesce("active_to", end)
    )
    return existing.select(*dimension.columns).unionByName(
        build_new_versions(snapshot.filter(is_change), spec, last_id)
    )


def build_new_versions(changes: DataFrame, spec: Scd2Spec, last_id: int) -> DataFrame:
    """Build one version per change, each ending when the next version of its key starts.

    Changes are applied by date, then by line id. Version ids increase in that order, so among versions that start
    on the same day, the one with the highest id is effective.
    """
    date_col = spec.changed_on
    change_dates = (
        changes.groupBy(*spec.keys, date_col)
        .agg(F.max(spec.line_id).alias("_last_line"))
        .withColumn(
            "_next_day",
            lead(date_col).over(Window.partitionBy(*spec.keys).orderBy(date_col)),
        )
    )
    versions = assign_ids(
        changes,
        spec.version_id,
        last_id,
        spec.keys,
        day_slices(date_col, spec.line_id),
        [date_col, spec.line_id],
    )
    end = when(col(spec.line_id) == col("_last_line"), col("_next_day")).otherwise(
        col(date_col)
    )
    return versions.join(change_dates, [*spec.keys, date_col]).select(
        spec.version_id,
        *spec.keys,
        *spec.attributes,
        col(date_col).alias("active_from"),
        end.alias("active_to")
    )


def with_version_numbers(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add ``version_no``, a 1-based sequence number per key in insertion order."""
    ranked = with_rank(
        dimension,
        "version_no",
        spec.keys,
        [id_slice(spec.version_id)],
        [spec.version_id],
    )
    return ranked.withColumn("version_no", col("version_no").cast("int"))


def merge_validity_intervals(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's validity intervals into contiguous ranges from ``span_from`` to ``span_to`` (gaps and islands).

    Overlapping and adjacent intervals are merged, and empty ones are dropped. ``span_to`` is null for an
    open-ended range. The windows run on one pre-aggregated row per key and start date.
    """
    open_end = 2**31 - 1
    window = Window.partitionBy(*keys).orderBy("active_from")
    max_previous_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(unix_date("active_from") > max_previous_end, lit(True))
    return (
        versions.filter(has_nonempty_interval())
        .groupBy(*keys, "active_from")
        .agg(F.max(coalesce(unix_date("active_to"), lit(open_end))).alias("_end"))
        .withColumn("_fresh_start", when(is_span_start, col("active_from")))
        .withColumn("span_from", F.max("_fresh_start").over(window))
        .groupBy(*keys, "span_from")
        .agg(date_from_unix_date(nullif(F.max("_end"), lit(open_end))).alias("span_to"))
    )
