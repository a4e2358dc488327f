"""Replay stored tables through a streaming job in arrival order."""

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hourledger.schemas import (
    AUDIT_LOG,
    RATE_SNAPSHOTS,
    STAFF_SNAPSHOTS,
    WORK_LOG,
    WORKBOOKS,
    Table,
)
from hourledger.session import (
    ROCKSDB_STATE_STORE_CONFIG,
    estimated_bytes,
    run_concurrently,
    scratch_dir,
    apply_config_defaults,
)
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store

ARRIVAL_COLUMNS = {
    WORK_LOG: "received_on",
    STAFF_SNAPSHOTS: "snapshot_date",
    RATE_SNAPSHOTS: "snapshot_date",
    WORKBOOKS: "modified_at",
    AUDIT_LOG: "action_ts",
}
BYTES_PER_PARTITION = 16 << 20

_stream_start_lock = Lock()


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_splits: int
) -> list[DataFrame]:
    """Split rows into consecutive time ranges of similar row count, keeping equal arrival times together."""
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    bounds = df.agg(
        percentile_approx(arrival_column, quantiles, 100).cast("array<string>")
    ).first()[0]
    if bounds is None:
        return [df] * num_splits
    splits = []
    for bound in bounds[:-1]:
        in_split = col(arrival_column) <= lit(bound).cast(
            df.schema[arrival_column].dataType
        )
        splits.append(df.filter(in_split))
        df = df.filter(~in_split)
    return [*splits, df]


def backfill(
    job: Callable[..., DataStreamWriter],
    source: FolderSource,
    *tables: Table,
    deliveries: int = 3,
) -> Store:
    """Replay full tables through ``job(*streams, location)`` and return a new store with the output.

    Each table is appended to its own input directory in ``deliveries`` batches. After each append, the job resumes
    from its checkpoint, processes the new data as one micro-batch and stops.
    """
    spark = source.spark
    base_dir = scratch_dir(spark, "backfill")
    input_dirs = [f"{base_dir}/inbox/{table.name}" for table in tables]
    table_splits = [
        split_by_arrival(source.read(table), ARRIVAL_COLUMNS[table], deliveries)
        for table in tables
    ]
    input_bytes = sum(estimated_bytes(source.read(table)) for table in tables)
    for batch_dfs in zip(*table_splits):
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, path, "append")
                for df, path in zip(batch_dfs, input_dirs)
            ),
        )
        streams = [
            spark.readStream.schema(table.ddl).parquet(path)
            for table, path in zip(tables, input_dirs)
        ]
        _start(
            spark,
            job(*streams, f"{base_dir}/tables").trigger(availableNow=True),
            input_bytes,
        ).awaitTermination()
    return Store(spark, f"{base_dir}/tables")


def _start(
    spark: SparkSession, writer: DataStreamWriter, input_bytes: int
) -> StreamingQuery:
    """Start a query with shuffle partitions capped by input size and RocksDB as the default state store.

    A query captures the session config at startup. Spark never coalesces stateful partitions, and each one
    writes its own files in every micro-batch.
    """
    config_key = "spark.sql.shuffle.partitions"
    max_partitions = max(
        input_bytes // BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    with _stream_start_lock:
        original_partitions = spark.conf.get(config_key)
        spark.conf.set(config_key, min(int(original_partitions), max_partitions))
        added_keys = apply_config_defaults(spark, ROCKSDB_STATE_STORE_CONFIG)
        try:
            return writer.start()
        finally:
            spark.conf.set(config_key, original_partitions)
            for key in added_keys:
                spark.conf.unset(key)
