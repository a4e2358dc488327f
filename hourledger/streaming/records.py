"""Small streaming materialized views of the staff list and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from hourledger.functions.values import is_blank
from hourledger.operators.keyed import latest_per_key
from hourledger.schemas import AUDIT_LOG, STAFF_SNAPSHOTS
from hourledger.sources.folder import FolderSource
from hourledger.streaming.backfill import backfill
from hourledger.streaming.sinks import KeyedTable, build_store_writer

CURRENT_STAFF = KeyedTable(
    "current_staff",
    "service_number string, staff_row_id bigint, snapshot_date date, employee_name string, "
    "position_name string, last_update_date date",
    ("service_number",),
)
AUDIT_ACTIVITY = KeyedTable(
    "audit_activity",
    "action_day date, audited_table string, action_name string, entries bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz",
    ("action_day", "audited_table", "action_name"),
)


def keep_current_staff(lines: DataFrame, location: str) -> DataStreamWriter:
    """Upsert each employee's latest record into ``CURRENT_STAFF``. Older records that arrive late are ignored."""
    valid_df = lines.filter(
        ~is_blank("service_number") & col("last_update_date").isNotNull()
    )
    latest_df = latest_per_key(
        valid_df,
        CURRENT_STAFF.keys,
        ["last_update_date", "snapshot_date", "staff_row_id"],
    )
    return build_store_writer(latest_df, location, CURRENT_STAFF.upsert)


def keep_audit_activity(entries: DataFrame, location: str) -> DataStreamWriter:
    """Maintain entry counts per day, table and action in ``AUDIT_ACTIVITY``.

    There is no watermark, so late entries are included. The state grows by a few rows per day.
    """
    action_day = col("action_ts").cast("date").alias("action_day")
    activity = entries.groupBy(action_day, "audited_table", "action_name").agg(
        count("*").alias("entries"),
        F.min("action_ts").alias("first_ts"),
        F.max("action_ts").alias("last_ts"),
    )
    return build_store_writer(activity, location, AUDIT_ACTIVITY.upsert)


def stream_staff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staff snapshots and return the latest record for each employee."""
    return CURRENT_STAFF.read(
        backfill(keep_current_staff, FolderSource(spark, data_dir), STAFF_SNAPSHOTS)
    )


def stream_audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the audit log and return its daily counts."""
    return AUDIT_ACTIVITY.read(
        backfill(keep_audit_activity, FolderSource(spark, data_dir), AUDIT_LOG)
    )
