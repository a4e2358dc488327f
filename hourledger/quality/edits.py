"""Detection of late-arriving timesheet edits that the incremental load misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, to_date, when

from hourledger.forms import ENTRY, TIMESHEET
from hourledger.operators.joins import lookup_join
from hourledger.operators.ordering import with_lag
from hourledger.schemas import DROP_FILES
from hourledger.session import materialize
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import publish_table
from hourledger.sources.workbooks import UNREADABLE_FILES, Workbooks


def find_edits_behind_watermarks(workbooks: Workbooks) -> DataFrame:
    """Return entries whose line count differs between a timesheet and its previous readable version.

    Only entries dated on or before the employee's latest work date in the previous version are included, because
    the watermark has already passed them. A corrected line appears as two entries: one whose count decreases and
    one whose count increases.
    """
    readable_files = workbooks.report().filter(
        (col("kind") == TIMESHEET.kind) & col("data_rows").isNotNull()
    )
    file_keys = ["folder", "file_name"]
    order_cols = ["modified_at", "file_id"]
    file_versions = with_lag(
        readable_files,
        "previous_file_id",
        col("file_id"),
        file_keys,
        [to_date("modified_at")],
        order_cols,
    )
    pair_keys = ["file_id", "previous_file_id", *file_keys]
    pair_lookup = file_versions.dropna(subset="previous_file_id").select(
        *pair_keys, explode(array(*pair_keys[:2])).alias("found_in")
    )

    lines = workbooks.lines(TIMESHEET).dropna(subset=["service_number", "work_date"])
    entry_counts = materialize(
        lines.groupBy(col("file_id").alias("found_in"), *ENTRY).count()
    )
    is_new = col("found_in") == col("file_id")
    count_exprs = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(column)
        for condition, column in ((~is_new, "old_copies"), (is_new, "new_copies"))
    ]
    comparison_df = (
        lookup_join(entry_counts, materialize(pair_lookup), ["found_in"])
        .groupBy(*pair_keys, *ENTRY)
        .agg(*count_exprs)
    )
    by_file_and_employee = entry_counts.groupBy(
        col("found_in").alias("previous_file_id"), "service_number"
    )
    return lookup_join(
        materialize(comparison_df.filter("old_copies != new_copies")),
        by_file_and_employee.agg(F.max("work_date").alias("mark")),
        ["previous_file_id", "service_number"],
        where=col("work_date") <= col("mark"),
    ).drop("mark")


def lost_timesheet_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return entries added, updated or deleted for dates already submitted, and report unreadable files."""
    workbooks = Workbooks.decode(
        FolderSource(spark, data_dir).read(DROP_FILES), [TIMESHEET]
    )
    publish_table(UNREADABLE_FILES, workbooks.failures(), output_dir)
    return find_edits_behind_watermarks(workbooks)
