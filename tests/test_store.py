from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourledger import session
from hourledger.cli import main
from hourledger.schemas import EMPLOYEES, FACTS, TOPICS, Table
from hourledger.sources.folder import FolderSource, SchemaMismatch
from hourledger.sources.store import Store
from hourledger.sources.warehouse import Warehouse
from tests.building import create_df, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "склад 1"))


def test_changes_are_invisible_to_other_readers_until_published(spark, store):
    store.append(TOPICS, create_df(spark, TOPICS, [(1, "a")]))
    assert collect_sorted_rows(store.read(TOPICS)) == [(1, "a")]
    assert store.reopen().read(TOPICS).isEmpty()
    store.publish()
    assert collect_sorted_rows(store.reopen().read(TOPICS)) == [(1, "a")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    snapshot_df = store.replace(TOPICS, create_df(spark, TOPICS, [(1, "a"), (2, "b")]))
    store.replace(TOPICS, store.read(TOPICS).filter("topic_id > 1"))
    store.publish()
    assert (snapshot_df.count(), collect_sorted_rows(store.reopen().read(TOPICS))) == (
        2,
        [(2, "b")],
    )


def test_only_replaced_and_abandoned_folders_are_superseded(spark, store, capsys):
    df = create_df(spark, TOPICS, [(1, "a")])
    abandoned_writer = store.reopen()
    abandoned_writer.append(TOPICS, df)
    store.append(TOPICS, df)
    store.publish()
    expected = sorted([*abandoned_writer.folders(TOPICS), *store.folders(TOPICS)])
    store.replace(TOPICS, df)
    store.publish()
    store.append(TOPICS, df)  # Simulate an uncommitted write from a run in progress
    assert main(["superseded", store.location]) == 0
    assert capsys.readouterr().out.splitlines() == expected


def test_appending_empty_dataframe_adds_no_folder(spark, store):
    df = spark.range(9, numPartitions=3).selectExpr(
        "id AS topic_id", "'a' AS topic_name"
    )
    for condition in ("topic_id < 0", "topic_id = 0", "topic_id = 8"):
        store.append(TOPICS, df.filter(condition))
    assert len(store.folders(TOPICS)) == store.read(TOPICS).count() == 2


def test_reopen_finds_latest_commit(store):
    for version in range(10):
        assert store.reopen().version == version
        store.publish()


def test_conflicting_commit_from_concurrent_writer_is_rejected(store):
    concurrent_writer = store.reopen()
    store.publish()
    with pytest.raises(FileExistsError):
        concurrent_writer.publish()


def test_empty_partitioned_table_without_declared_schema_preserves_columns(
    spark, store
):
    table = Table("reports", "by_month", partition_by=("month",))
    df = create_df(spark, "hours double, month int", [(1.5, 1), (2.0, 2)])
    store.replace(table, df.limit(0))
    store.publish()
    assert store.reopen().read(table).dtypes == df.dtypes
    store.append(table, df)
    store.append(table, df)
    assert collect_sorted_rows(store.read(table).filter("month = 2")) == [(2.0, 2)] * 2


def test_store_is_readable_after_being_moved(spark, store, tmp_path):
    store.append(TOPICS, create_df(spark, TOPICS, [(1, "a")]))
    store.publish()
    new_path = (tmp_path / "склад 1").rename(tmp_path / "moved")
    assert collect_sorted_rows(Store(spark, str(new_path)).read(TOPICS)) == [(1, "a")]


def test_wrong_column_type_or_missing_column_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"topic_id": ["1"]}), tmp_path / "dm_topics.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="topic_id must be bigint but is string; topic_name .* missing",
    ):
        FolderSource(spark, str(tmp_path)).read_checked(TOPICS)


def test_new_ids_increase_monotonically_and_skip_orphaned_foreign_keys(spark, tmp_path):
    source = FolderSource(
        spark,
        write_tables(
            tmp_path, dm_topics=[(1, "a")], fct_works=[(1, 1, 9_000_000, 1, 1, 1.0)]
        ),
    )
    warehouse = Warehouse.cloned_from(source, [TOPICS, FACTS])
    ids = []
    for name in "bcd":
        ids.append(
            warehouse.insert(
                TOPICS, create_df(spark, "topic_name string", [(name,)]), ["topic_name"]
            ).first()[0]
        )
        warehouse.publish()
        warehouse = warehouse.reopen()
    assert 9_000_000 < ids[0] < ids[1] < ids[2]
    assert warehouse.read(EMPLOYEES).isEmpty() and source.read(TOPICS).count() == 1


def test_opening_nonexistent_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.existing(spark, str(tmp_path))


def test_materialized_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(session.checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in file
        for file in session.materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_tables_deletes_only_tables_created_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.short_lived_tables(spark):
        (scoped_df,) = session.run_concurrently(
            spark, lambda: session.materialize(spark.range(3))
        )
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert outer_df.count() == 3 and not any(file.exists() for file in files)


def test_run_concurrently_raises_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
