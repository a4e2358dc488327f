"""Union, deduplication, upsert and surrogate key helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, lit, max_by, min_by, row_number, struct

from hourledger.functions.id_words import all_ids_distinct, bitmap_word_index
from hourledger.operators.joins import hash_bucket
from hourledger.operators.ordering import Columns, with_rank
from hourledger.session import materialize

# Far more buckets than even a large cluster has tasks, so that buckets hash evenly across tasks.
ID_BUCKETS = 1 << 20
# Maximum id range that a single load may consume. Leaves room for millions of loads.
MAX_ID_SPAN = 1 << 40


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, keeping duplicates. ``allow_missing`` fills missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting first. Each task shuffles one row per key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``keys``, which must be unique on both sides.

    Columns missing from ``updates`` keep their values, and are null in inserted rows. Each side is scanned once.
    """
    update_cols = [column for column in updates.columns if column not in keys]
    other_cols = [column for column in target.columns if column not in updates.columns]
    unioned = union_all(
        [target.withColumn("_age", lit(1)), updates.withColumn("_age", lit(0))],
        allow_missing=True,
    )
    aggs = [min_by(col, "_age").alias(col) for col in update_cols] + [
        F.max(col).alias(col) for col in other_cols
    ]
    return unioned.groupBy(*keys).agg(*aggs).select(*target.columns)


def assign_ids(
    df: DataFrame,
    name: str,
    last_id: int,
    keys: Sequence[str],
    slices: Columns = (),
    order: Columns = (),
) -> DataFrame:
    """Add unique, deterministic ids greater than ``last_id`` that do not depend on partitioning or row order.

    Rows are hashed by ``keys`` into a fixed number of buckets, which generate interleaved sequences. This avoids
    a global sort and, unlike hashed ids, cannot produce collisions. The ids are not consecutive.

    If ``keys`` are not unique, pass ``order`` and its ``slices``; ids then increase in that order within each key.
    """
    bucketed = df.withColumn("_bucket", hash_bucket(keys, ID_BUCKETS))
    if order:
        ranked = with_rank(bucketed, "_rank", ["_bucket"], slices, order)
    else:
        ranked = bucketed.withColumn(
            "_rank", row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
        )
    new_id = (
        (F.col("_rank").cast("bigint") - 1) * ID_BUCKETS
        + F.col("_bucket")
        + (last_id + 1)
    )
    return ranked.select(new_id.alias(name), *df.columns)


def assign_stable_row_ids(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Add unique positive ids that are derived from ``keys`` and stable across re-evaluations of the result.

    A single bigint key that is unique and spans less than ``MAX_ID_SPAN`` is simply offset, which avoids shuffling
    the rows. Any other key falls back to ``assign_ids``.
    """
    if [dtype for column, dtype in df.dtypes if column in keys] == ["bigint"]:
        (key,) = keys
        aggs = (
            all_ids_distinct(key).alias("is_unique"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
        word_stats = df.groupBy(bitmap_word_index(key)).agg(*aggs)
        is_unique, min_key, max_key = word_stats.agg(
            bool_and("is_unique"), F.min("first"), F.max("last")
        ).first()
        if is_unique and max_key - min_key < MAX_ID_SPAN:
            return df.select((F.col(key) - min_key + 1).alias(name), "*")
    return materialize(assign_ids(df, name, 0, keys), compact=True)
