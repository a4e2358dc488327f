"""Joins that handle skewed keys.

Adaptive query execution splits skewed joins automatically, but only if both sides are shuffled solely for that join.
That is not the case if the lookup side was just grouped or windowed by the join key. ``lookup_join`` handles both
cases. Jobs use it to join raw rows to tables that grow over time, and use plain joins for pre-aggregated rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from hourledger.session import truncate_lineage, fits_broadcast

# Salted keys hash to random tasks, so each salt should cover far fewer rows than an average task.
SALTS_PER_TASK = 16
# Keys are salted by hash bucket. This many buckets per salt limits replication to a few percent of the lookup table.
BUCKETS_PER_SALT = 64
BLOOM_MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash the key columns to a deterministic bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def find_skewed_buckets(df: DataFrame, bucket: Column, min_share: float) -> DataFrame:
    """Return each ``_bucket`` that holds at least ``min_share`` of the rows, with its ``_share`` of the ``_total``.

    Every key that frequent falls into one of these buckets, and there are at most ``1 / min_share`` of them. Counting
    buckets instead of keys keeps the shuffle small regardless of key cardinality or width.
    """
    counts = truncate_lineage(df.groupBy(bucket.alias("_bucket")).count())
    counts = counts.withColumn("_total", counts.agg(F.sum("count")).scalar())
    return counts.selectExpr("_bucket", "count / _total AS _share", "_total").filter(
        col("_share") >= min_share
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    salt_by: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df``, joining on the keys ``on`` and the condition ``where``.

    ``how`` is ``inner`` or ``left``. A lookup table within the session's broadcast threshold is left for Spark to
    broadcast. Otherwise, skewed keys are salted in proportion to their share of the rows, and only their lookup rows
    are replicated. The salt is a hash of the ``salt_by`` columns, by default all columns except non-key doubles; set
    it explicitly if rows with the same key differ only in doubles. Key frequencies are measured on ``probe`` if
    given: a DataFrame that has the same keys as ``df`` but is cheaper to compute.
    """
    if not fits_broadcast(lookup_df):
        df, lookup_df = _salt_skewed_keys(
            df, lookup_df, on, salt_by, df if probe is None else probe
        )
        on = [*on, "_salt"]
    key_aliases = {key: f"_matched_{key}" for key in on}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop nearly all rows of a large ``df`` that have no match in ``keys_df``, without shuffling it.

    A join would shuffle all of ``df`` to match a few rows, so this applies a Bloom filter of the keys during the scan.
    There are no false negatives, so an exact join can follow. The join keys must have the same types on both sides.
    """
    return (
        df if fits_broadcast(df) else _probe_bloom_filter(df, keys_df, on, "left_semi")
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an exact anti join, shuffling only the rows of ``df`` that are likely to match ``keys_df``."""
    if fits_broadcast(keys_df):
        return df.join(keys_df, list(on), "left_anti")
    false_positives = _probe_bloom_filter(df, keys_df, on, "left_semi").join(
        keys_df, list(on), "left_anti"
    )
    return _probe_bloom_filter(df, keys_df, on, "left_anti").unionByName(
        false_positives
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: Sequence[str] = ()
) -> DataFrame:
    """Perform an exact left ``lookup_join``, shuffling only the rows of ``df`` that are likely to have a match."""
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, on, "left")
    joined = lookup_join(
        _probe_bloom_filter(df, lookup_df, on, "left_semi"),
        lookup_df,
        on,
        "left",
        salt_by=salt_by,
        probe=df,
    )
    return joined.unionByName(
        _probe_bloom_filter(df, lookup_df, on, "left_anti"), allowMissingColumns=True
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to a Bloom filter of ``keys_df``, stored as 64-bit words; each key sets four bits in one word.

    Only non-zero words are broadcast, capped by Spark's size limit for runtime Bloom filters. The default of 8 MB
    gives a 3% false positive rate at eight million keys.
    """
    num_words = max(int(df.sparkSession.conf.get(BLOOM_MAX_BITS_CONF)) // 64, 1)
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 24), lit(num_words))
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bloom),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _salt_skewed_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    probe: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    total_salts = SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = hash_bucket(on, total_salts * BUCKETS_PER_SALT)
    skewed_buckets = find_skewed_buckets(probe, bucket, 1 / total_salts)
    skewed_buckets = broadcast(
        skewed_buckets.select("_bucket", "_share")
    )  # at most total_salts rows
    num_salts = coalesce(ceil(col("_share") * total_salts), lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(skewed_buckets, bucket == col("_bucket"), "left").select(
            *side.columns, salt.alias("_salt")
        )

    # The salt must be deterministic so that a retried task sends each row to the same partition. Hash the row's values,
    # excluding non-key doubles, which may be sums whose low-order bits change when recomputed.
    salt_columns = salt_by or [
        column for column, dtype in df.dtypes if dtype != "double" or column in on
    ]
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(df, pmod(xxhash64(*salt_columns), num_salts)), add_salt(
        lookup_df, all_salts
    )
