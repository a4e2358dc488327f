"""Incremental load state, stored as key-value entries with JSON values.

A *watermark* is the latest date that a load has processed. There is one per versioned dimension, and one per
employee for timesheet lines. The *cursor* is the ID of the last fact loaded into the mart.
"""

from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    format_string,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from hourledger.forms import RATE_CARD, STAFF_LIST, TIMESHEET
from hourledger.functions.dates import parse_iso_date
from hourledger.functions.json_values import json_object_agg, parse_object
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import assign_ids, union_all, upsert_by_key
from hourledger.schemas import LOAD_INFO, WORK_LOG, Table
from hourledger.session import materialize
from hourledger.sources.folder import Tables
from hourledger.sources.store import publish_table
from hourledger.sources.warehouse import Warehouse, open_tables

# State keys. Work watermarks may be sharded across any number of keys that share the prefix.
EMPLOYEES_WATERMARK = "employees_last_date"
STANDARDS_WATERMARK = "standard_last_date"
WORK_WATERMARKS = "works_last_dates"
MART_CURSOR = "full_works_last_id"

WATERMARKS_PER_ENTRY = 2_000

EXPORTED_STATE = Table("export", "load_state", "state_key string, state_value string")


def get_saved_date(state: DataFrame, key: str, field: str = "last_date") -> date | None:
    """Return the date saved under ``key``, or None if it is missing or malformed."""
    return _get_saved_value(
        state, key, parse_iso_date(_parse_state_field(field, "string"))
    )


def saved_cursor(state: DataFrame) -> int:
    """Return the mart cursor, or 0 if it is missing or malformed."""
    return (
        _get_saved_value(state, MART_CURSOR, _parse_state_field("last_id", "bigint"))
        or 0
    )


def _parse_state_field(name: str, data_type: str) -> Column:
    return parse_object(col("state_value"), f"struct<{name}: {data_type}>")[name]


def _get_saved_value(state: DataFrame, key: str, value: Column) -> Any:
    row = state.filter(col("state_key") == key).select(value).first()
    return row[0] if row else None


def work_marks(state: DataFrame) -> DataFrame:
    """Return the watermark (``mark``) for each ``service_number``: the latest valid date saved for it."""
    return (
        state.filter(col("state_key").startswith(WORK_WATERMARKS))
        .select(
            explode(parse_object(col("state_value"))).alias("service_number", "day")
        )
        .groupBy("service_number")
        .agg(F.max(parse_iso_date(col("day"))).alias("mark"))
        .filter(col("mark").isNotNull())
    )


def flag_behind_watermark(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add an ``is_behind`` flag that is true for lines dated on or before their employee's watermark."""
    is_behind = coalesce(col("work_date") <= col("mark"), lit(False))
    joined_df = lookup_join(
        lines, watermarks, ["service_number"], "left", salt_by=["log_id"]
    )
    return joined_df.withColumn("is_behind", is_behind).drop("mark")


def filter_after_watermark(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return lines dated after their employee's watermark, and all lines of employees without one."""
    return (
        flag_behind_watermark(lines, watermarks)
        .filter(~col("is_behind"))
        .drop("is_behind")
    )


def advance_watermarks(watermarks: DataFrame, lines: DataFrame) -> DataFrame:
    """Advance each employee's watermark to their latest date in ``lines``, never dropping or lowering one."""
    work_dates = lines.select("service_number", col("work_date").alias("mark"))
    return (
        watermarks.unionByName(work_dates)
        .groupBy("service_number")
        .agg(F.max("mark").alias("mark"))
    )


def build_max_value_entry(
    df: DataFrame, column: str, key: str, field: str
) -> DataFrame:
    """Build a state entry that stores the maximum of ``column`` as ``field``. Empty input yields no entry."""
    return _build_state_entry(df.agg(F.max(column).alias(field)).dropna(), key)


def build_date_entry(spark: SparkSession, key: str, field: str, day: date) -> DataFrame:
    """Build a state entry that stores ``day`` as ``field``."""
    return _build_state_entry(
        spark.range(1, numPartitions=1).select(lit(day).alias(field)), key
    )


def _build_state_entry(value_df: DataFrame, key: str) -> DataFrame:
    # A plain literal key would be constant-folded, and joins on it would no longer be equi-joins.
    return value_df.select(
        explode(create_map(lit(key), to_json(struct("*")))).alias(
            "state_key", "state_value"
        )
    )


def build_watermark_entries(watermarks: DataFrame) -> DataFrame:
    """Build state entries for all work watermarks, hash-sharded across enough keys to keep each value small.

    Watermarks are never dropped, so the shard count never decreases and every key in use is rewritten.
    """
    observation = Observation()
    watermarks = materialize(watermarks.observe(observation, count("*").alias("marks")))
    num_shards = 1 << (observation.get["marks"] // WATERMARKS_PER_ENTRY).bit_length()
    return _group_watermarks(
        watermarks,
        format_string("shard-%d", pmod(xxhash64("service_number"), lit(num_shards))),
    )


def _group_watermarks(watermarks: DataFrame, suffix: Column) -> DataFrame:
    key = concat(lit(f"{WORK_WATERMARKS}/"), suffix).alias("state_key")
    return watermarks.groupBy(key).agg(
        json_object_agg("service_number", "mark").alias("state_value")
    )


def save_state(
    warehouse: Warehouse, entries: Iterable[DataFrame | None], table: Table = LOAD_INFO
) -> None:
    """Upsert entries by key, ignoring any that are None. Existing keys keep their IDs; other keys are unchanged."""
    entries = [entry for entry in entries if entry is not None]
    if not entries:
        return
    merged_df = upsert_by_key(warehouse.read(table), union_all(entries), ["state_key"])
    with_ids_df = assign_ids(
        merged_df, "fresh_id", warehouse.last_id(table), ["state_key"]
    )
    warehouse.replace(
        table, with_ids_df.withColumn("state_id", coalesce("state_id", "fresh_id"))
    )


def read_load_state(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse the saved state the same way the loads do, returning one typed row per watermark or cursor.

    A row with neither ``last_date`` nor ``last_id`` indicates an unusable value. Loads treat it as a missing
    watermark and would reprocess the same rows.
    """
    key = col("state_key")
    watermarks = when(key.startswith(WORK_WATERMARKS), parse_object(col("state_value")))
    raw_date = when(
        key.isin(EMPLOYEES_WATERMARK, STANDARDS_WATERMARK),
        _parse_state_field("last_date", "string"),
    ).otherwise(col("day"))
    return (
        open_tables(spark, tables)
        .read(LOAD_INFO)
        .select("*", explode_outer(watermarks).alias("service_number", "day"))
        .select(
            "state_key",
            "service_number",
            parse_iso_date(raw_date).alias("last_date"),
            when(key == MART_CURSOR, _parse_state_field("last_id", "bigint")).alias(
                "last_id"
            ),
        )
    )


def export_load_state(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Export watermarks derived from the valid raw rows, with one work watermark entry per timesheet file.

    Each such entry has one JSON field per distinct employee in the file, regardless of their line count.
    """
    source = open_tables(spark, tables)
    lines = TIMESHEET.valid(source.read(WORK_LOG))
    watermarks = lines.groupBy("source_file", "service_number").agg(
        F.max("work_date").alias("mark")
    )
    entries = [_group_watermarks(watermarks, col("source_file"))]
    for form, key in (
        (STAFF_LIST, EMPLOYEES_WATERMARK),
        (RATE_CARD, STANDARDS_WATERMARK),
    ):
        entries.append(
            build_max_value_entry(
                form.valid(source.read(form.table)),
                "last_update_date",
                key,
                "last_date",
            )
        )
    return publish_table(EXPORTED_STATE, union_all(entries), output_dir)
