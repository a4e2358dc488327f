"""Detect changes between consecutive full staff snapshots by comparing values rather than relying on update dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from hourledger.functions.values import is_blank
from hourledger.operators.changes import change_image, diff_rows
from hourledger.operators.keyed import assign_ids, latest_per_key
from hourledger.schemas import AUDIT_LOG, STAFF_SNAPSHOTS, Table
from hourledger.session import materialize
from hourledger.sources.folder import Tables
from hourledger.sources.store import publish_table
from hourledger.sources.warehouse import open_tables
from hourledger.star import EMPLOYEE

LIST_CHANGES = Table("audit", "staff_list_changes", AUDIT_LOG.ddl)
STAFF_HISTORY = Table(
    "audit",
    "staff_history",
    "service_number string, valid_from date, valid_to date, employee_name string, position_name string, "
    "end_reason string",
)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per employee and snapshot, with the next snapshot's date (if any) as ``next_list``."""
    snapshot_date = col("snapshot_date")
    snapshot_dates = snapshots.agg(sort_array(collect_set(snapshot_date)).alias("days"))
    next_dates = snapshot_dates.select(
        "days", posexplode("days").alias("index", "snapshot_date")
    ).select(snapshot_date, get("days", col("index") + 1).alias("next_list"))
    keyed_rows = snapshots.filter(~is_blank("service_number"))
    latest_rows = latest_per_key(
        keyed_rows,
        ["snapshot_date", "service_number"],
        ["last_update_date", "staff_row_id"],
    )
    return latest_rows.join(
        broadcast(next_dates), "snapshot_date"
    )  # Safe to broadcast: at most one row per day


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the change feed between consecutive snapshots, keyed by the later ``snapshot_date``."""
    deduplicated = deduplicate_snapshots(snapshots)
    previous = deduplicated.withColumn("snapshot_date", col("next_list")).dropna(
        subset="snapshot_date"
    )
    current = deduplicated.filter(
        col("snapshot_date") > snapshots.agg(F.min("snapshot_date")).scalar()
    )
    return diff_rows(
        previous,
        current,
        ["snapshot_date", "service_number"],
        [*EMPLOYEE, "last_update_date"],
    )


def build_history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build one SCD2 version per run of consecutive snapshots in which an employee has the same name and position."""
    window = Window.partitionBy("service_number").orderBy("snapshot_date")
    date_col = col("snapshot_date")
    attributes = struct("employee_name", "position_name")
    is_unchanged = (lag("next_list").over(window) == date_col) & lag(attributes).over(
        window
    ).eqNullSafe(attributes)
    in_next_snapshot = lead(date_col).over(window) == col("next_list")
    end_reason = when(in_next_snapshot, "changed").when(
        col("next_list").isNotNull(), "removed"
    )
    return (
        deduplicate_snapshots(snapshots)
        .withColumns(
            {
                "started_on": when(is_unchanged, None).otherwise(date_col),
                "end_reason": end_reason,
            }
        )
        .withColumn("valid_from", F.max("started_on").over(window))
        .groupBy(*EMPLOYEE, "valid_from")
        .agg(
            max_by("next_list", date_col).alias("valid_to"),
            max_by("end_reason", date_col).alias("end_reason"),
        )
    )


def staff_snapshot_diff(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write inserts, updates and deletes between consecutive snapshots as audit entries and return the changes."""
    changes = materialize(
        diff_snapshots(open_tables(spark, tables).read(STAFF_SNAPSHOTS))
    )
    entries = changes.withColumns(
        {
            "audited_table": lit(STAFF_SNAPSHOTS.name),
            "action_ts": col("snapshot_date").cast("timestamp_ntz"),
            "row_data": change_image(col("OLD"), col("NEW")),
        }
    )
    publish_table(
        LIST_CHANGES,
        assign_ids(entries, "audit_id", 0, ["snapshot_date", "service_number"]),
        output_dir,
    )
    fields = {
        "name": "employee_name",
        "position": "position_name",
        "update_date": "last_update_date",
    }
    old_new_exprs = [
        f"{side}.{column} AS {side}_{name}"
        for name, column in fields.items()
        for side in ("old", "new")
    ]
    return changes.selectExpr(
        "snapshot_date", "service_number", "action_name", *old_new_exprs
    )


def rebuild_staff_history(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write and return employee history built only from snapshots, capturing undated edits, departures and rehires."""
    history = build_history_from_snapshots(
        open_tables(spark, tables).read(STAFF_SNAPSHOTS)
    )
    return publish_table(STAFF_HISTORY, history, output_dir)
