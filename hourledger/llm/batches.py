"""Apply vectorized Python functions to a DataFrame in Arrow batches of bounded size."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourledger.session import apply_config_defaults

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20
# Python workers share executor memory with the JVM's off-heap allocations. By default these include several
# 64 MB Arrow batches per task, and a buffer the size of a column chunk per vectored read thread.
LOW_MEMORY_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "parquet.hadoop.vectored.io.enabled": "false",
}
# This module is unpickled again for each task, so workers track their last stage ID in an environment variable.
_LAST_STAGE_ENV_VAR = "HOURLEDGER_LAST_STAGE"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Any]  # One Arrow array, NumPy array or list per output column


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the columns it yields to the types in ``schema``.

    Also applies any ``LOW_MEMORY_CONF`` settings that are not already set on the session.
    """
    apply_config_defaults(df.sparkSession, LOW_MEMORY_CONF)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _release_memory()
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                (
                    values.cast(field.type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                )
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused allocator memory when a reused worker starts a new stage."""
    stage_id = str(TaskContext.get().stageId())
    if os.environ.get(_LAST_STAGE_ENV_VAR) == stage_id:
        return
    os.environ[_LAST_STAGE_ENV_VAR] = stage_id
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` produced by ``text_slices``."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose total ``text`` size exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[int]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the row offsets of the group boundaries.

    With millions of small groups this is much cheaper than ``applyInArrow``. The caller must limit group size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            *boundaries, _ = find_run_boundaries(batch[key].to_numpy())
            pending = [batch.slice(boundaries[-1])]
            if boundaries[-1]:
                yield func(batch.slice(0, boundaries[-1]), boundaries)
        for batch in pending:
            yield func(batch, [0, batch.num_rows])

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def broadcast_with_worker_cache(
    spark: SparkSession, payload: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast ``payload`` and return a getter for tasks that computes ``build(payload)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"payload": payload})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["payload"])
        return cache["built"]

    return get_or_build


def find_run_boundaries(values: np.ndarray) -> list[int]:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]


def offsets_of(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
