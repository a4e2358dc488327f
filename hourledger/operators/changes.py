"""Change data capture (CDC) feeds: each row has an ``action_name`` and the record's ``OLD`` and ``NEW`` structs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from hourledger.functions.json_values import row_image


def diff_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``before`` into ``after``, comparing ``columns``.

    Keys must be unique on both sides. The column comparison is null-safe.
    """
    old = before.select(*keys, struct(*columns).alias("OLD"))
    new = after.select(*keys, struct(*columns).alias("NEW"))
    action = (
        when(isnull("OLD"), "INSERT").when(isnull("NEW"), "DELETE").otherwise("UPDATE")
    )
    return (
        old.join(new, list(keys), "full")
        .filter(~col("OLD").eqNullSafe(col("NEW")))
        .select(*keys, action.alias("action_name"), "OLD", "NEW")
    )


def as_inserts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``df`` to a change feed with one insert per row."""
    return df.selectExpr(
        *keys,
        "'INSERT' AS action_name",
        "if(false, struct(*), NULL) AS OLD",
        "struct(*) AS NEW"
    )


def change_image(old: Column, new: Column) -> Column:
    """Serialize a change as JSON: the new row for an insert, the old row for a delete, and both for an update."""
    action = col("action_name")
    return (
        when(action == "INSERT", row_image(new))
        .when(action == "DELETE", row_image(old))
        .otherwise(row_image(struct(new.alias("NEW"), old.alias("OLD"))))
    )
