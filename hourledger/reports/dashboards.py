"""Publish the work and staff dashboards together as the last step of the daily job."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hourledger.defaults import RUN_DATE
from hourledger.operators.keyed import union_all
from hourledger.plans.refresh import refresh_from_tables
from hourledger.reports.lifecycle import (
    STAFF_EVENT_COUNTS,
    STAFF_EVENTS,
    write_staff_dashboard,
)
from hourledger.reports.work import (
    EMPLOYEE_HOURS,
    TOPIC_HOURS,
    WORK_DETAIL,
    report_months,
    write_work_dashboard,
)
from hourledger.schemas import DETAIL_TABLES, EMPLOYEES, RECENT_MART, Table
from hourledger.session import run_concurrently, short_lived_tables
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.warehouse import Warehouse
from hourledger.star import Star


def publish_dashboards(
    warehouse: Warehouse, monthly_hours: DataFrame, store: Store, as_of: date
) -> None:
    """Replace all five datasets in one step. Hours reports aggregate ``monthly_hours``, from ``report_months``."""
    with short_lived_tables(store.spark):
        run_concurrently(
            store.spark,
            partial(write_work_dashboard, Star(warehouse), monthly_hours, store, as_of),
            partial(write_staff_dashboard, warehouse.read(EMPLOYEES), store, as_of),
        )
    store.publish()


def published_items(store: Store) -> DataFrame:
    """Return the published row count, total and share per report, month and item (employee, topic or event type)."""

    def read_report_items(
        table: Table, item_col: str, total_col: str | None
    ) -> DataFrame:
        df = store.read(table)

        def col_or_null(column: str | None, data_type: str) -> Column:
            return (col(column) if column in df.columns else lit(None)).cast(data_type)

        key_cols = lit(table.name), col_or_null("months_back", "int"), item_col
        return df.select(
            *key_cols, col_or_null(total_col, "double"), col_or_null("share", "double")
        ).toDF("report", "months_back", "item", "total", "share")

    reports = [
        read_report_items(EMPLOYEE_HOURS, "service_number", "hours"),
        read_report_items(TOPIC_HOURS, "topic", "hours"),
        read_report_items(WORK_DETAIL, "service_number", "standard_hours"),
        read_report_items(STAFF_EVENTS, "change_info", None),
        read_report_items(STAFF_EVENT_COUNTS, "change_info", "amount"),
    ]
    agg_exprs = (
        count("*").alias("row_count"),
        F.sum("total").alias("total"),
        F.sum("share").alias("share"),
    )
    return union_all(reports).groupBy("report", "months_back", "item").agg(*agg_exprs)


def refresh_and_publish_dashboards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily job and, once it has succeeded, publish both dashboards with hours from the recent mart.

    Uses a clone of the stored tables if ``warehouse_dir`` is omitted. Returns a summary of the published data.
    """
    warehouse_dir = (
        warehouse_dir
        or Warehouse.cloned_from(FolderSource(spark, data_dir), DETAIL_TABLES).location
    )
    refresh_from_tables(spark, data_dir, warehouse_dir, run_date)
    warehouse = Warehouse.existing(spark, warehouse_dir)
    store = Store.at(spark, output_dir)
    publish_dashboards(
        warehouse, report_months(warehouse.read(RECENT_MART), run_date), store, run_date
    )
    return published_items(store.reopen())
