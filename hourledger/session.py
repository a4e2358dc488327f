"""Spark session configuration, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hourledger.sources.files import get_file_system

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Timesheets compress well. Without this, Spark would broadcast tables many times the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Lets Spark split a few small files across cores, and pack many small workbooks into one task.
    "spark.sql.files.openCostInBytes": "256k",
}
# Keeps streaming state on disk instead of on the heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Parquet options for data with sequential ids and repetitive text. The v2 writer delta-encodes the ids.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_tables: ContextVar[list[str]] = ContextVar("short_lived_tables")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs. ``config`` and ``spark-submit`` override the tuning defaults."""
    builder = SparkSession.builder.appName("hourledger").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_config_defaults(spark, TUNING_DEFAULTS | ROCKSDB_STATE_STORE_CONFIG)
    return spark


def apply_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> set[str]:
    """Apply ``defaults`` to the config keys that are not already set, and return those keys."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate: based on file size for a scan, and usually too high after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not directory:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        directory = tempfile.mkdtemp(prefix="hourledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's folder in the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{checkpoint_dir(spark)}/hourledger-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. ``compact`` saves disk space but is slightly slower.

    Unlike a cache, the table survives executor loss, and Spark plans later joins using its actual size.
    """
    path = scratch_dir(rows.sparkSession, "rows")
    rows.write.options(**(PARQUET_WRITE_OPTIONS if compact else {})).parquet(path)
    _scratch_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created inside the block."""
    created_paths = []
    token = _scratch_tables.set(created_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in created_paths:
            fs, hadoop_path = get_file_system(spark, path)
            fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = scratch_dir(spark, "rows")
    with short_lived_tables(spark):
        rows = compute()
        rows.write.parquet(path)
    _scratch_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of ``rows``. Use it for results whose size does not affect join planning."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    The steps inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
