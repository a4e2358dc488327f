"""Exact quantiles computed without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from hourledger.operators.ordering import magnitude_slice, with_running_total


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``cumulative``, the running sum of weights in value order, and the group's ``total``.

    ``histogram`` must have one row per group and distinct finite value.
    """
    return with_running_total(
        histogram, col(weight_col), keys, [magnitude_slice(value_col)], [value_col]
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate cumulative row counts into the linearly interpolated quantile at ``probability * (n - 1)``."""
    position = (col("total") - 1) * probability
    lower = F.min(when(col("cumulative") > floor(position), col(value_col)))
    upper = F.min(when(col("cumulative") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``probabilities``."""
    cumulative_counts = with_cumulative_weights(
        df.groupBy(*keys, value_col).count(), keys, value_col, "count"
    )
    quantiles = [
        quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*quantiles)
