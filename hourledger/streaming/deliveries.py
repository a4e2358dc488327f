"""Streaming timesheet ingestion: workbook decoding, deduplication and late-row handling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    current_timestamp,
    lead,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from hourledger.forms import ENTRY, TIMESHEET
from hourledger.functions.values import is_blank
from hourledger.operators.joins import lookup_join
from hourledger.schemas import WORK_LOG, WORKBOOKS, Table
from hourledger.session import materialize, run_concurrently
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.workbooks import UNREADABLE_FILES, Workbooks
from hourledger.streaming.backfill import backfill
from hourledger.streaming.sinks import KeyedTable, append_batch, build_store_writer

DECODED_LINES = Table("live", "timesheet_lines")
DISTINCT_ENTRIES = Table("live", "distinct_entries")
ACCEPTED_LINES = Table("live", "accepted_lines", WORK_LOG.ddl)
SKIPPED_LINES = Table("live", "skipped_lines", WORK_LOG.ddl)
WATERMARKS = KeyedTable(
    "work_marks",
    "service_number string, received_on date, earlier_mark date, mark date",
    ("service_number",),
)


def ingest_deliveries(files: DataFrame, location: str) -> DataStreamWriter:
    """Append the rows of each incoming timesheet to ``DECODED_LINES`` and report unreadable files."""

    def decode_batch(store: Store, batch_df: DataFrame) -> None:
        workbooks = Workbooks.decode(batch_df, [TIMESHEET])
        run_concurrently(
            store.spark,
            partial(append_batch, store, DECODED_LINES, workbooks.lines(TIMESHEET)),
            partial(append_batch, store, UNREADABLE_FILES, workbooks.failures()),
        )

    return build_store_writer(files, location, decode_batch)


def pass_entries_once(lines: DataFrame, location: str) -> DataStreamWriter:
    """Deduplicate entries with no time limit, appending each to ``DISTINCT_ENTRIES`` when it is first seen.

    Uses an aggregation instead of ``dropDuplicates`` to combine duplicates before the shuffle. In a streaming query,
    ``current_timestamp`` identifies the micro-batch, so an entry is new if ``first_seen`` equals ``last_seen``. If the
    clock stalls or moves backwards, the batch is also anti-joined against the entries already written.
    """
    entries = (
        lines.withColumn("batch", unix_micros(current_timestamp()))
        .groupBy(*ENTRY)
        .agg(
            F.min("log_id").alias("log_id"),
            F.min("batch").alias("first_seen"),
            F.max("batch").alias("last_seen"),
        )
    )

    def append_new_entries(store: Store, batch_df: DataFrame) -> None:
        new_entries = materialize(batch_df.filter("first_seen = last_seen"))
        min_ts, max_ts = new_entries.agg(
            F.min("first_seen"), F.max("first_seen")
        ).first()
        max_written_ts = store.notes.get("passed_until", 0)
        if min_ts is not None and min_ts <= max_written_ts:
            existing_entries = store.read(DISTINCT_ENTRIES).select(
                struct(*ENTRY).alias("entry")
            )
            new_entries = new_entries.join(
                existing_entries, struct(*ENTRY) == col("entry"), "left_anti"
            )
        store.notes["passed_until"] = max(max_written_ts, max_ts or 0)
        append_batch(store, DISTINCT_ENTRIES, new_entries.select("log_id", *ENTRY))

    return build_store_writer(entries, location, append_new_entries)


def apply_marks(lines: DataFrame, location: str) -> DataStreamWriter:
    """Route rows to ``ACCEPTED_LINES`` or ``SKIPPED_LINES``. Input must arrive in ``received_on`` order.

    A row is accepted if it is dated after the employee's watermark: the latest work date received on earlier days.
    State is kept in a table, since a per-key stateful function would send all of an employee's rows to one task.
    The table stores the watermark before and after the employee's last arrival day, so a day can span batches.
    """

    def route_batch(store: Store, batch_df: DataFrame) -> None:
        day_keys = ["service_number", "received_on"]
        state_df = WATERMARKS.read(store, batch_df.select("service_number"))
        prior_watermarks = state_df.selectExpr(
            "service_number",
            "stack(2, date_sub(received_on, 1), earlier_mark, received_on, mark)",
        ).toDF(*day_keys, "work_date")
        window = Window.partitionBy("service_number").orderBy("received_on")
        daily_watermarks = materialize(
            batch_df.select(*day_keys, "work_date")
            .unionByName(prior_watermarks)
            .groupBy(*day_keys)
            .agg(
                F.min("work_date").alias("earliest"), F.max("work_date").alias("latest")
            )
            .select(
                *day_keys,
                "earliest",
                F.max("latest")
                .over(window.rowsBetween(Window.unboundedPreceding, -1))
                .alias("earlier_mark"),
                F.max("latest").over(window).alias("mark"),
                lead("received_on").over(window).isNull().alias("is_last"),
            )
        )
        # Few days contain late rows, and only those need to be joined to the batch.
        late_days = materialize(
            daily_watermarks.filter("earliest <= earlier_mark").select(
                *day_keys, "earlier_mark"
            )
        )
        joined_df = lookup_join(batch_df, late_days, day_keys, "left")
        is_late = coalesce(col("work_date") <= col("earlier_mark"), lit(False))
        run_concurrently(
            store.spark,
            partial(append_batch, store, ACCEPTED_LINES, joined_df.filter(~is_late)),
            partial(append_batch, store, SKIPPED_LINES, joined_df.filter(is_late)),
            partial(WATERMARKS.upsert, store, daily_watermarks.filter("is_last")),
        )

    return build_store_writer(
        lines.filter(~is_blank("service_number") & col("work_date").isNotNull()),
        location,
        route_batch,
    )


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all workbooks and summarize the decoded rows of each timesheet."""
    lines = backfill(ingest_deliveries, FolderSource(spark, data_dir), WORKBOOKS).read(
        DECODED_LINES
    )
    return lines.groupBy("file_id", "folder").agg(
        count("*").alias("entries"),
        count_distinct("service_number").alias("employees"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        F.sum("amount_sheets").alias("sheets"),
    )


def stream_distinct_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the work log and count distinct entries and work days per service number."""
    entries = backfill(pass_entries_once, FolderSource(spark, data_dir), WORK_LOG).read(
        DISTINCT_ENTRIES
    )
    counts = [
        count("*").alias("entries"),
        count_distinct("work_date").alias("work_days"),
    ]
    return entries.groupBy("service_number").agg(*counts)


def stream_work_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the work log and return each employee's watermark with accepted and skipped row counts."""
    store = backfill(apply_marks, FolderSource(spark, data_dir), WORK_LOG)
    summary = WATERMARKS.read(store).select("service_number", "mark")
    for table, count_column in (
        (ACCEPTED_LINES, "accepted_rows"),
        (SKIPPED_LINES, "skipped_rows"),
    ):
        counts = (
            store.read(table)
            .groupBy("service_number")
            .agg(count("*").alias(count_column))
        )
        summary = summary.join(counts, "service_number", "left")
    return summary.fillna(0)
