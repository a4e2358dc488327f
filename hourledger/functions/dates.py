"""Date helpers for reporting months and stored dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when

# Dashboards and the recent mart tier show the current month and the two before it.
RECENT_MONTHS = 3


def month_offset(base_date: date, months: int) -> date:
    """Return the first day of the month ``months`` months after ``base_date``. The offset may be negative."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


def retention_cutoff(as_of: date) -> date:
    """Return the first day of the retention window for recent data."""
    return month_offset(as_of, 1 - RECENT_MONTHS)


def months_back(as_of: date, date_col: Column) -> Column:
    """Count calendar months from ``date_col`` to ``as_of``: 0 for the same month, negative for later months."""
    return lit(as_of.year * 12 + as_of.month) - (
        F.year(date_col) * 12 + F.month(date_col)
    )


def before_month(
    cutoff: date, year_col: str = "year", month_col: str = "month"
) -> Column:
    """Check whether a year and month precede those of ``cutoff``, in a form that allows Parquet predicate pushdown."""
    return (col(year_col) < cutoff.year) | (
        (col(year_col) == cutoff.year) & (col(month_col) < cutoff.month)
    )


def in_trailing_year(column: str, as_of: date) -> Column:
    """Check whether a date is later than one year before ``as_of``. Dates after ``as_of`` also match."""
    return col(column) > add_months(lit(as_of), -12)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, or return null. A plain cast would also accept ``2024`` or ``2024-1-1``."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def wall_clock(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
