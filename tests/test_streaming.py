"""Tests for streaming behavior across micro-batches. Final states are compared with SQL elsewhere."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourledger.forms import TIMESHEET
from hourledger.schemas import (
    AUDIT_LOG,
    RATE_SNAPSHOTS,
    STAFF_SNAPSHOTS,
    WORK_LOG,
    Table,
)
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.workbooks import watch_drop_folders
from hourledger.streaming import deliveries, records, sinks, totals
from hourledger.streaming.backfill import backfill, split_by_arrival
from tests.building import day, create_df, prepend_headers, write_tables, xlsx
from tests.comparing import collect_sorted_rows


def make_march_date(day_of_month: int):
    return day(f"2025-03-{day_of_month:02d}")


def make_work_log_row(log_id: int, received_day: int, work_day: int) -> tuple:
    return (
        log_id,
        "a.xlsx",
        log_id,
        make_march_date(received_day),
        "001",
        "Ann",
        make_march_date(work_day),
        4.0,
        None,
        "T1",
        "1.1",
        "draft",
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input rows, runs a streaming job until they are processed, and returns its store."""

    def run_job(job, rows_by_table: dict[Table, list[tuple]]) -> Store:
        for table, rows in rows_by_table.items():
            (tmp_path / table.name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    create_df(spark, table, rows).toArrow(),
                    tmp_path / table.name / f"{uuid.uuid4()}.parquet",
                )
        streams = [
            spark.readStream.schema(table.ddl).parquet(str(tmp_path / table.name))
            for table in rows_by_table
        ]
        job(*streams, str(tmp_path / "store")).trigger(
            availableNow=True
        ).start().awaitTermination()
        return Store(spark, str(tmp_path / "store"))

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_failed_batch_retry_is_idempotent(deliver, monkeypatch, published):
    original_publish = Store.publish

    def failing_publish(store: Store) -> None:
        if published:
            original_publish(store)
        raise RuntimeError("made-up failure")

    deliver(
        deliveries.pass_entries_once,
        {WORK_LOG: [make_work_log_row(1, 1, 1), make_work_log_row(2, 1, 1)]},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", failing_publish)
        deliver(
            deliveries.pass_entries_once,
            {WORK_LOG: [make_work_log_row(3, 2, 1), make_work_log_row(4, 2, 2)]},
        )
    store = deliver(
        deliveries.pass_entries_once,
        {WORK_LOG: [make_work_log_row(5, 3, 2), make_work_log_row(6, 3, 3)]},
    )
    assert collect_sorted_rows(store.read(deliveries.DISTINCT_ENTRIES), "log_id") == [
        (1,),
        (4,),
        (6,),
    ]


def test_deduplicates_entries_when_processing_time_is_frozen(deliver, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: lit(datetime(2025, 3, 1)))
    deliver(deliveries.pass_entries_once, {WORK_LOG: [make_work_log_row(1, 1, 1)]})
    store = deliver(
        deliveries.pass_entries_once,
        {WORK_LOG: [make_work_log_row(2, 2, 1), make_work_log_row(3, 2, 2)]},
    )
    assert collect_sorted_rows(store.read(deliveries.DISTINCT_ENTRIES), "log_id") == [
        (1,),
        (3,),
    ]


def test_arrival_date_split_across_batches_uses_same_watermark(deliver):
    deliver(
        deliveries.apply_marks,
        {WORK_LOG: [make_work_log_row(1, 10, 5), make_work_log_row(2, 11, 9)]},
    )
    store = deliver(
        deliveries.apply_marks,
        {
            WORK_LOG: [
                make_work_log_row(3, 11, 6),
                make_work_log_row(4, 11, 5),
                make_work_log_row(5, 12, 9),
            ]
        },
    )
    assert collect_sorted_rows(store.read(deliveries.ACCEPTED_LINES), "log_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(store.read(deliveries.SKIPPED_LINES), "log_id") == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(deliveries.WATERMARKS.read(store), "mark") == [
        (make_march_date(9),)
    ]


def test_backdated_rate_updates_published_totals(deliver):
    def update_totals(work_log_rows: list[tuple], rates: list[tuple]) -> list[tuple]:
        rate_rows = [
            (
                row_id,
                make_march_date(20),
                "1.1",
                ratio,
                "drawing",
                make_march_date(effective_day),
            )
            for row_id, ratio, effective_day in rates
        ]
        store = deliver(
            totals.keep_piecework_totals,
            {WORK_LOG: work_log_rows, RATE_SNAPSHOTS: rate_rows},
        )
        return collect_sorted_rows(
            totals.PIECEWORK_TOTALS.read(store), "entries", "unpriced_entries", "hours"
        )

    assert update_totals(
        [make_work_log_row(1, 10, 2), make_work_log_row(2, 10, 8)], []
    ) == [(2, 2, 0.0)]
    assert update_totals([], [(5, 0.5, 8)]) == [(2, 1, 2.0)]
    assert update_totals([], [(4, 9.0, 8), (3, 1.0, 1)]) == [(2, 0, 6.0)]


def test_stale_staff_record_does_not_overwrite_newer_record(deliver):
    deliver(
        records.keep_current_staff,
        {
            STAFF_SNAPSHOTS: [
                (1, make_march_date(10), "001", "Ann", None, make_march_date(9))
            ]
        },
    )
    store = deliver(
        records.keep_current_staff,
        {
            STAFF_SNAPSHOTS: [
                (2, make_march_date(20), "001", "Ann", "clerk", make_march_date(1))
            ]
        },
    )
    assert collect_sorted_rows(
        records.CURRENT_STAFF.read(store), "staff_row_id", "position_name"
    ) == [(1, None)]


def test_unreadable_file_does_not_stop_stream(spark, tmp_path):
    rows = [
        ("1", "Ann", make_march_date(3), 2.5),
        ("2", "Bo", make_march_date(9), -1.0),
        (None, "Cy", "soon", "2,5"),
    ]
    contents = [
        b"made-up bytes",
        xlsx(prepend_headers(TIMESHEET, rows)),
        xlsx(prepend_headers(TIMESHEET, rows[2:])),
    ]
    files = [
        (n, "a", "headsectors_info", datetime(2025, 3, n), content)
        for n, content in enumerate(contents, 1)
    ]
    assert collect_sorted_rows(
        deliveries.stream_workbook_ingest(
            spark, write_tables(tmp_path, workbooks=files)
        )
    ) == [
        (2, "a", 3, 2, make_march_date(3), make_march_date(9), 1.5),
        (3, "a", 1, 0, None, None, None),
    ]


def test_watched_folder_ingests_each_file_once(spark, tmp_path):
    (tmp_path / "drop" / "old").mkdir(parents=True)
    for name in ("headsectors_info_1", "old/headsectors_info_2", "headsectors_info 3"):
        (tmp_path / "drop" / name).write_bytes(
            xlsx(prepend_headers(TIMESHEET, [("1", "Ann")]))
        )
        writer = deliveries.ingest_deliveries(
            watch_drop_folders(spark, str(tmp_path / "drop")), str(tmp_path / "store")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    decoded_df = Store(spark, str(tmp_path / "store")).read(deliveries.DECODED_LINES)
    assert collect_sorted_rows(decoded_df, "file_name") == [
        ("headsectors_info 3",),
        ("headsectors_info_1",),
    ]


def test_folder_compaction_preserves_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    keyed_table = sinks.KeyedTable("latest", "key int, value int", ("key",))
    append_table = Table("live", "every")
    folder_counts = []
    for batch_id in range(1, 6):
        batch_df = create_df(
            spark, keyed_table.ddl, [(0, batch_id), (batch_id, batch_id)]
        )
        keyed_table.upsert(store, batch_df)
        sinks.append_batch(store, append_table, batch_df)
        store.publish()
        folder_counts.append(
            (len(store.folders(keyed_table.table)), len(store.folders(append_table)))
        )
    assert collect_sorted_rows(keyed_table.read(store)) == [
        (0, 5),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]
    assert collect_sorted_rows(store.read(append_table)) == sorted(
        (key, batch_id) for batch_id in range(1, 6) for key in (0, batch_id)
    )
    assert folder_counts == [(1, 1), (2, 1), (2, 2), (2, 1), (2, 2)]


def test_backfill_batches_contain_each_row_once_in_arrival_order(spark):
    work_log_df = create_df(
        spark, WORK_LOG, [make_work_log_row(n, 1 + n // 4, 1) for n in range(40)]
    )
    batches = [
        collect_sorted_rows(batch_df, "received_on", "log_id")
        for batch_df in split_by_arrival(work_log_df, "received_on", 3)
    ]
    assert all(batches) and sum(batches, []) == collect_sorted_rows(
        work_log_df, "received_on", "log_id"
    )


def test_small_backfill_limits_partitions_and_preserves_session_config(
    spark, samples, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    store = backfill(
        records.keep_audit_activity,
        FolderSource(spark, str(samples / "sf0.001")),
        AUDIT_LOG,
    )
    assert store.notes["last_batch"] == 2
    assert (
        len(store.read(records.AUDIT_ACTIVITY.table).inputFiles())
        <= 3 * spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_backfill_uses_rocksdb_state_store_with_default_session(spark, tmp_path):
    default_session = spark.newSession()
    source = FolderSource(
        default_session, write_tables(tmp_path, work_log=[make_work_log_row(1, 1, 1)])
    )
    store = backfill(deliveries.pass_entries_once, source, WORK_LOG, deliveries=1)
    assert (
        "RocksDB"
        in Path(store.location.removeprefix("file:"), "_progress/offsets/0").read_text()
    )
    assert "RocksDB" not in default_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
