"""Row counts, shares of a total and subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import union_all
from hourledger.session import materialize


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, name: str = "row_count"
) -> DataFrame:
    """Return one row per DataFrame, with its key in ``label_col`` and its row count in ``name``."""
    spark = next(iter(dfs.values())).sparkSession
    zeros = spark.range(1, numPartitions=1).select(
        explode(lit(list(dfs))).alias(label_col), lit(0).alias(name)
    )
    ones = (
        df.select(lit(key).alias(label_col), lit(1).alias(name))
        for key, df in dfs.items()
    )
    return union_all([zeros, *ones]).groupBy(label_col).agg(F.sum(name).alias(name))


def with_share(
    df: DataFrame, value_col: str, keys: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add each row's share of its group total, or null if the total is 0.

    Totals are joined back instead of computed over a window, because the groups may be heavily skewed.
    """
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    return (
        lookup_join(df, totals, keys)
        .withColumn(name, try_divide(value_col, "_total"))
        .drop("_total")
    )


def explode_grains(
    grains: Mapping[str, Sequence[str]], columns: Sequence[str]
) -> Column:
    """Emit each row once per named ``grain``, nulling the ``columns`` outside that grain, as in GROUPING SETS."""

    def build_grain_struct(grain: str) -> Column:
        masked = [
            when(lit(column in grains[grain]), col(column)).alias(column)
            for column in columns
        ]
        return struct(lit(grain).alias("grain"), *masked)

    return inline(array(*map(build_grain_struct, grains)))
