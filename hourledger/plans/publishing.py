"""Publish the mart and report views to a SQL database for reporting tools."""

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from hourledger.operators.keyed import union_all
from hourledger.reports.views import STAFF_VIEW, WORK_VIEWS
from hourledger.schemas import HISTORY_MART, RECENT_MART
from hourledger.session import is_local
from hourledger.sources.database import Database
from hourledger.star import EMPLOYEE

DATABASE_URL_SETTING = "spark.hourledger.database.url"

# Twice the maximum lengths in the input specs, because some databases count an emoji as two characters.
TEXT_COLUMN_TYPES = "service_number VARCHAR(20), employee_name VARCHAR(100), position_name VARCHAR(100), topic VARCHAR(100)"


def reporting_database(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url``, defaulting to the session's ``spark.hourledger.database.url``.

    If neither is set, a local session falls back to an embedded in-memory database for experimentation. That
    database is only visible to this process, so a URL is required on a cluster.
    """
    if url := url or spark.conf.get(DATABASE_URL_SETTING, None):
        return Database(spark, url)
    if not is_local(spark):
        raise ValueError(
            f"Pass the JDBC URL of the reporting database, or set {DATABASE_URL_SETTING}."
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", os.devnull
    )
    return Database(spark, f"jdbc:derby:memory:mart_{uuid.uuid4().hex};create=true")


def publish_mart(database: Database, recent: DataFrame, history: DataFrame) -> None:
    """Atomically replace both tiers in the database. NaN hours are stored as NULL, as most databases reject NaN."""
    hours = nanvl("hours", lit(None).cast("double"))
    tiers = {RECENT_MART.name: recent, HISTORY_MART.name: history}
    database.replace_tables(
        {name: df.withColumn("hours", hours) for name, df in tiers.items()},
        TEXT_COLUMN_TYPES,
    )


def read_published_mart(database: Database) -> DataFrame:
    """Read both tiers from the database, labeling each row with its ``table_name``."""
    tiers = union_all(
        database.read(table.name, "month").withColumn("table_name", lit(table.name))
        for table in (RECENT_MART, HISTORY_MART)
    )
    return tiers.withColumn("hours", coalesce("hours", lit(float("nan"))))


def publish_views(database: Database, views: Mapping[str, DataFrame]) -> None:
    """Atomically replace the ``report_views`` in the database, as tables with unbounded text columns.

    Most databases reject NaN and infinity, so such hours are stored as NULL, with their string form in ``odd_hours``.
    """
    hours = col("standard_hours")
    is_finite = F.abs(hours) < float("inf")
    hours_cols = {
        "standard_hours": when(is_finite, hours),
        "odd_hours": when(~is_finite, hours.cast("string")),
    }
    tables = {
        name: (
            df.withColumns(hours_cols).drop("fact_id", "months_back")
            if name in WORK_VIEWS
            else df
        )
        for name, df in views.items()
    }
    database.replace_tables(tables)


def read_published_views(database: Database) -> DataFrame:
    """Read all four views from the database, labeling each row with its ``view_name``."""
    hours = coalesce("standard_hours", col("odd_hours").cast("double"))
    views = {
        name: database.read(name, "line_no").withColumn("standard_hours", hours)
        for name in WORK_VIEWS
    }
    views[STAFF_VIEW] = database.read(STAFF_VIEW, "date_update")
    combined = union_all(
        (df.withColumn("view_name", lit(name)) for name, df in views.items()),
        allow_missing=True,
    )
    work_cols = "line_no", *EMPLOYEE, "topic", "year", "month", "standard_hours"
    return combined.select(
        "view_name", *work_cols, "date_update", "change_info", "note"
    )
