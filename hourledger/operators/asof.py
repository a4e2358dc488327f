"""As-of joins: look up the version of a record that was effective on a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, quarter, when, year

from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import latest_per_key
from hourledger.session import materialize

# Up to this many versions per key, comparing a row against every version is cheapest.
SHORT_HISTORY_THRESHOLD = 100


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    date_col: str,
    tiebreaker: str,
    valid_from: str = "active_from",
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its key with the latest ``valid_from`` on or before ``date_col``.

    Ties on the start date go to the highest ``tiebreaker``. A version stays effective until the next one starts,
    regardless of its own end date. Unmatched rows are dropped unless ``how="left"``.

    Only the versions are sorted, and each row matches at most one of them in an equi-join. Long histories are first
    deduplicated to one version per day, and their rows look up the quarter in which their version started, to avoid
    comparing against the full history. ``probe`` is passed to ``lookup_join``.
    """

    def range_join(
        df: DataFrame,
        history: DataFrame,
        on: Sequence[str],
        how: str,
        probe: DataFrame | None,
    ) -> DataFrame:
        next_start = lead(valid_from).over(
            Window.partitionBy(*on).orderBy(valid_from, tiebreaker)
        )
        asof_date = col(date_col)
        valid_to = col("_until")
        is_effective = (asof_date >= col(valid_from)) & (
            valid_to.isNull() | (asof_date < valid_to)
        )
        intervals = history.withColumn("_until", next_start)
        return lookup_join(df, intervals, on, how, is_effective, probe=probe).drop(
            "_until"
        )

    if (
        versions.groupBy(*on)
        .count()
        .filter(col("count") > SHORT_HISTORY_THRESHOLD)
        .isEmpty()
    ):
        return range_join(df, versions, on, how, probe)

    is_long = count("*").over(Window.partitionBy(*on)) > SHORT_HISTORY_THRESHOLD
    history = latest_per_key(versions, [*on, valid_from], [tiebreaker])
    history = history.withColumn(
        "_quarter", when(is_long, year(valid_from) * 4 + quarter(valid_from))
    )
    min_exprs = (F.min(column).alias(column) for column in (valid_from, tiebreaker))
    quarters = materialize(
        history.dropna(subset="_quarter").groupBy(*on, "_quarter").agg(*min_exprs)
    )
    df = (
        range_join(df, quarters, on, "left", probe)
        .drop(valid_from, tiebreaker)
        .fillna(0, "_quarter")
    )
    return range_join(
        df, history.fillna(0, "_quarter"), [*on, "_quarter"], how, None
    ).drop("_quarter")
