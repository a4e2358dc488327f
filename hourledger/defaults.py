"""Default job dates. Jobs never read the system clock, so every run is reproducible."""

from datetime import date, datetime, time

RUN_DATE = date(2025, 6, 15)
REPORT_DATE = date(2025, 1, 15)
MART_DATE = date(2024, 12, 15)
LOAD_TIME = time(6, 0)


def scheduled_start(run_date: date) -> datetime:
    """Return the scheduled start time of the load for ``run_date``."""
    return datetime.combine(run_date, LOAD_TIME)
