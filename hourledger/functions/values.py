"""Column expressions for blank checks, amounts and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    when,
)

_PLAIN_DECIMAL_FORMAT = (
    "0." + "#" * 340
)  # Enough decimal places for the smallest double


def blank_condition(column: str, data_type: str = "string") -> str:
    """Return a SQL predicate matching blank cells, which exports write as null, an empty string or NaN.

    Values are not trimmed, so a single space is not blank.
    """
    conditions_by_type = {
        "string": f" OR `{column}` IN ('', 'NaN')",
        "double": f" OR isnan(`{column}`)",
    }
    return f"(`{column}` IS NULL{conditions_by_type.get(data_type, '')})"


def is_blank(column: str, data_type: str = "string") -> Column:
    return expr(blank_condition(column, data_type))


def is_positive(column: str) -> Column:
    """Check whether an amount is finite and positive. The upper bound also excludes NaN, which sorts last."""
    return (col(column) > 0) & (col(column) < float("inf"))


def standard_hours(
    sheets: str = "amount_sheets", hours: str = "amount_hours", ratio: str = "ratio"
) -> Column:
    """Compute standard hours: reported hours for hourly work, otherwise sheets times rate, ignoring reported hours."""
    return when(col(sheets) == 0, col(hours)).otherwise(col(sheets) * col(ratio))


def number_to_text(number: Column) -> Column:
    """Format a double as the shortest plain decimal that round-trips, e.g. 8, 2.5, 10000000 or 0.0001."""
    # Before Java 19, some large doubles are printed with spurious digits, e.g. 2e23 as 1.9999999999999998E23.
    rounded = format_string("%.14e", number)
    large_text = when(
        rounded.try_cast("double") == number,
        rounded.try_cast("decimal(38, 0)").cast("string"),
    )
    plain = call_function("format_number", number + 0.0, lit(_PLAIN_DECIMAL_FORMAT))
    as_long = number.try_cast("bigint")  # Integers are much cheaper to format
    return coalesce(
        when(F.abs(number) >= 1e15, large_text).when(
            as_long == number, as_long.cast("string")
        ),
        plain,
    )
