"""Write the audit log: one entry with JSON row images for every row that a load actually changes."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from hourledger.defaults import RUN_DATE, scheduled_start
from hourledger.functions.dates import wall_clock
from hourledger.operators.changes import change_image
from hourledger.operators.keyed import union_all
from hourledger.operators.scd2 import with_version_numbers
from hourledger.plans.dimensions import STAFF, merge_list
from hourledger.plans.state import save_state
from hourledger.schemas import AUDIT_LOG, EMPLOYEES, LOAD_INFO, Table
from hourledger.sources.delivery import get_snapshot_as_of
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse


def log_changes(
    warehouse: Warehouse,
    at: datetime,
    changes: Mapping[Table, DataFrame],
    only_inserts: bool = False,
) -> DataFrame:
    """Append an audit entry for each insert, update and delete from ``pending_changes`` and return the entries.

    ``only_inserts`` assumes that every row has a newly assigned ID. Audit IDs are then derived by offsetting the
    row IDs, which avoids a shuffle.
    """
    if not changes:
        return warehouse.read(AUDIT_LOG, [])
    row_data = change_image(col("OLD"), col("NEW")).alias("row_data")
    entries = union_all(
        feed.select(
            "action_name",
            lit(table.name).alias("audited_table"),
            feed[0].alias("row_id"),
            row_data,
        )
        for table, feed in changes.items()
    )
    entries = entries.withColumn("action_ts", wall_clock(at))
    if not only_inserts:
        return warehouse.insert(AUDIT_LOG, entries, ["audited_table", "row_id"])
    audit_id = lit(None)
    last_id = warehouse.last_id(AUDIT_LOG)
    for name, min_id, max_id in sorted(
        entries.groupBy("audited_table").agg(F.min("row_id"), F.max("row_id")).collect()
    ):
        audit_id = when(
            col("audited_table") == name, col("row_id") - min_id + (last_id + 1)
        ).otherwise(audit_id)
        last_id += max_id - min_id + 1
    return warehouse.append(AUDIT_LOG, entries.withColumn("audit_id", audit_id))


def log_truncates(
    warehouse: Warehouse, tables: Sequence[Table], at: datetime
) -> DataFrame:
    """Append one audit entry per truncated table, with no row image, and return the entries."""
    entries = warehouse.spark.range(1, numPartitions=1).select(
        lit("TRUNCATE").alias("action_name"),
        explode(lit([table.name for table in tables])).alias("audited_table"),
        wall_clock(at).alias("action_ts"),
        lit(None).cast("string").alias("row_data"),
    )
    return warehouse.insert(AUDIT_LOG, entries, ["audited_table"])


def audit_employee_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge the latest staff snapshot into a clone of the stored tables, then write and return the audit entries.

    Each entry also identifies its employee version by service number and version number. ``data_without_id`` is the
    row JSON without ``emp_id``, so two warehouses can be compared regardless of their surrogate keys.
    """
    source = FolderSource(spark, data_dir)
    started_at = scheduled_start(run_date)
    warehouse = Warehouse.cloned_from(
        source, [EMPLOYEES, LOAD_INFO, AUDIT_LOG], warehouse_dir
    )
    snapshot = get_snapshot_as_of(source.read_checked(STAFF.form.table), run_date)
    save_state(warehouse, [merge_list(warehouse, STAFF, snapshot, run_date)])
    entries = log_changes(warehouse, started_at, warehouse.pending_changes([EMPLOYEES]))
    warehouse.publish()
    emp_id_pattern = r'"emp_id":(-?\d+),'  # Cannot match inside a string value, where quotes are escaped
    entries = entries.withColumns(
        {
            "emp_id": regexp_extract("row_data", emp_id_pattern, 1).cast("bigint"),
            "data_without_id": regexp_replace("row_data", emp_id_pattern, ""),
        }
    )
    return entries.join(
        with_version_numbers(warehouse.read(EMPLOYEES), STAFF.versioning), "emp_id"
    ).select(
        "service_number",
        "version_no",
        "emp_id",
        "action_name",
        "action_ts",
        "row_data",
        "data_without_id",
    )
