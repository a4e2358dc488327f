"""Audit log queries: field-level changes, point-in-time reconstruction and drift detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    map_keys,
    struct,
    when,
    xxhash64,
)

from hourledger.functions.dates import parse_iso_date, wall_clock
from hourledger.functions.json_values import (
    parse_object,
    quote_json_numbers,
    unquote_json_numbers,
)
from hourledger.operators.changes import diff_rows
from hourledger.operators.keyed import latest_per_key
from hourledger.schemas import AUDIT_LOG, EMPLOYEES, Table
from hourledger.sources.folder import Tables
from hourledger.sources.warehouse import open_tables

ENTRY_ORDER = ("action_ts", "audit_id")
REPLAY_CUTOFF = datetime(2024, 7, 1)


def replay_audit_log(audit_log: DataFrame, table: Table) -> DataFrame:
    """Reconstruct the rows of ``table`` from ``audit_log``.

    Every entry contains a full row image, so no sequential replay is needed: each row is determined by its latest
    entry after the last TRUNCATE. Entries without a parseable id are skipped, and unparseable fields become null.
    """
    action = col("action_name")
    order_key = struct(*ENTRY_ORDER)
    entries = audit_log.filter(col("audited_table") == table.name)
    last_truncate = entries.filter(action == "TRUNCATE").agg(F.max(order_key)).scalar()
    after_image = parse_object(col("row_data"), "struct<NEW: map<string, string>>")[
        "NEW"
    ]
    row_image = when(action == "UPDATE", after_image).otherwise(
        parse_object(col("row_data"))
    )
    fields = [
        _cast_text(col("image")[column], data_type).alias(column)
        for column, data_type in table.types.items()
    ]
    changes = (
        entries.filter(
            action.isin("INSERT", "UPDATE", "DELETE")
            & coalesce(order_key > last_truncate, lit(True))
        )
        .select(
            *ENTRY_ORDER, "action_name", _prevent_inlining(row_image).alias("image")
        )
        .select(*ENTRY_ORDER, "action_name", *fields)
        .dropna(subset=table.id_column)
    )
    return (
        latest_per_key(changes, [table.id_column], ENTRY_ORDER)
        .filter(action != "DELETE")
        .select(*table.columns)
    )


def _prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive parse expression into each downstream filter."""
    return explode(array(expr))


def _cast_text(text: Column, data_type: str) -> Column:
    return parse_iso_date(text) if data_type == "date" else text.try_cast(data_type)


def extract_field_changes(audit_log: DataFrame) -> DataFrame:
    """Return one row per changed field in each UPDATE by comparing its before and after images, for any schema.

    Numbers are compared and returned in their original text representation.
    """
    marker = concat(
        lit("~"), xxhash64("row_data").cast("string"), lit("~")
    )  # assumes no payload contains its own hash
    quoted_json = quote_json_numbers(col("row_data"), marker)
    images = parse_object(
        quoted_json, "struct<NEW: map<string, string>, OLD: map<string, string>>"
    )
    old = col("images.OLD")
    new = col("images.NEW")
    field_name = col("field_name")
    return (
        audit_log.filter(col("action_name") == "UPDATE")
        .withColumn("images", _prevent_inlining(images))
        .withColumn("field_name", explode(array_union(map_keys(old), map_keys(new))))
        .withColumn("old_value", unquote_json_numbers(old[field_name], marker))
        .withColumn("new_value", unquote_json_numbers(new[field_name], marker))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "audit_id",
            "field_name",
            "audited_table",
            "action_ts",
            "old_value",
            "new_value",
        )
    )


def detect_drift(
    current_df: DataFrame, audit_log: DataFrame, table: Table
) -> DataFrame:
    """Return the ids where a table differs from its replayed audit log, with the ``finding`` and differing columns."""
    attributes = table.columns[1:]
    action = col("action_name")
    differing_cols = [
        when(~col("OLD")[name].eqNullSafe(col("NEW")[name]), name)
        for name in attributes
    ]
    finding = when(action == "INSERT", "only_in_table").when(
        action == "DELETE", "only_in_log"
    )
    return diff_rows(
        replay_audit_log(audit_log, table), current_df, [table.id_column], attributes
    ).select(
        table.id_column,
        finding.otherwise("differs").alias("finding"),
        when(action == "UPDATE", concat_ws(",", *differing_cols)).alias(
            "differing_columns"
        ),
    )


def audit_field_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the logged updates as field-level changes with old and new values."""
    return extract_field_changes(open_tables(spark, tables).read(AUDIT_LOG))


def audit_point_in_time(
    spark: SparkSession, tables: Tables, before: datetime = REPLAY_CUTOFF
) -> DataFrame:
    """Reconstruct the employee dimension using only audit entries earlier than ``before``."""
    audit_log = open_tables(spark, tables).read(AUDIT_LOG)
    return replay_audit_log(
        audit_log.filter(col("action_ts") < wall_clock(before)), EMPLOYEES
    )


def audit_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find employee rows that were inserted, updated or deleted without an audit entry."""
    source = open_tables(spark, tables)
    return detect_drift(source.read(EMPLOYEES), source.read(AUDIT_LOG), EMPLOYEES)
