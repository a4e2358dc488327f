"""Warehouse setup and maintenance: creation, Spark SQL view registration, compaction and truncation for reloads."""

from collections import Counter
from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, split

from hourledger.audit.trail import log_truncates
from hourledger.defaults import REPORT_DATE, RUN_DATE, scheduled_start
from hourledger.operators.summaries import count_rows
from hourledger.plans.facts import REJECTED_WORK
from hourledger.plans.mart import ORPHAN_FACTS
from hourledger.quality.mart import read_tier
from hourledger.reports.views import VIEWS, report_views
from hourledger.schemas import (
    AUDIT_LOG,
    AUDITED_TABLES,
    DATES,
    DETAIL_TABLES,
    FACTS,
    HISTORY_MART,
    MART_TABLES,
    RECENT_MART,
    STORED_TIERS,
    WAREHOUSE_TABLES,
    Table,
)
from hourledger.session import run_concurrently
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import part_of
from hourledger.sources.warehouse import Warehouse
from hourledger.star import partition_by_work_month

# Compacted files are clustered by the columns that queries filter on.
CLUSTERED_BY = {
    AUDIT_LOG: ("audited_table",),
    RECENT_MART: ("year", "month"),
    HISTORY_MART: ("year", "month"),
}


def create_warehouse(
    spark: SparkSession, location: str | None, source_dir: str | None = None
) -> Warehouse:
    """Create the three layers with empty tables, or open the warehouse if it exists.

    If ``source_dir`` is given, a new warehouse is seeded with copies of the eight detail tables in that folder. If
    any of them does not match its declared schema, ``SchemaMismatch`` is raised and nothing is created.
    """
    warehouse = Warehouse.at(spark, location)
    if warehouse.version:
        return warehouse
    for table in WAREHOUSE_TABLES:
        warehouse.clear(table)
    if source_dir:
        source = FolderSource(spark, source_dir)
        source_dfs = run_concurrently(
            spark, *(partial(source.read_checked, table) for table in DETAIL_TABLES)
        )
        seed_data = dict(zip(DETAIL_TABLES, source_dfs))
        seed_data[FACTS] = partition_by_work_month(seed_data[FACTS], seed_data[DATES])
        run_concurrently(
            spark,
            *(partial(warehouse.replace, table, df) for table, df in seed_data.items()),
        )
    warehouse.mart_is_whole = not source_dir
    warehouse.publish()
    return warehouse


def register_views(
    warehouse: Warehouse, as_of: date, views: Collection[str] = VIEWS
) -> None:
    """Register Spark SQL temp views: each report view by name, and each table as ``<layer>_<name>``.

    The views are pinned to one published snapshot for the whole session. Register them again to see later loads.
    """
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(f"{table.layer}_{table.name}")
    for name, df in report_views(warehouse, as_of, views).items():
        df.createOrReplaceTempView(name)


def compact(warehouse: Warehouse) -> None:
    """Compact the folders added by daily loads into one per table, or one per month for the fact table.

    The data is unchanged. Fact partitions that are already in a single folder are not rewritten.
    """

    def compact_table(table: Table) -> None:
        if len(warehouse.folders(table)) > 1:
            cluster_cols = CLUSTERED_BY.get(table, ())
            df = warehouse.read(table).hint("rebalance", *cluster_cols)
            warehouse.replace(
                table, df.sortWithinPartitions(*cluster_cols, table.id_column)
            )

    def compact_facts() -> None:
        month_by_folder = {
            folder: part_of(folder) for folder in warehouse.folders(FACTS)
        }
        folder_counts = Counter(month_by_folder.values())
        if fragmented := [
            folder
            for folder, month in month_by_folder.items()
            if not month or folder_counts[month] > 1
        ]:
            warehouse.link(
                FACTS,
                [folder for folder in month_by_folder if folder not in fragmented],
            )
            warehouse.append(
                FACTS, partition_by_work_month(warehouse.read(FACTS, fragmented), dates)
            )

    dates = warehouse.read(DATES)
    other_tables = [
        table for table in (*WAREHOUSE_TABLES, ORPHAN_FACTS) if table != FACTS
    ]
    run_concurrently(
        warehouse.spark,
        compact_facts,
        *(partial(compact_table, table) for table in other_tables),
    )
    warehouse.publish()


def truncate_for_reload(
    warehouse: Warehouse, truncated_at: datetime, *, confirmed: bool = False
) -> None:
    """Truncate all detail tables except the audit log, and log one TRUNCATE entry per table.

    The mart and pending rejects derive from those tables and are also cleared, or the reload would double-count them.
    """
    if not confirmed:
        raise ValueError(
            f"Emptying the warehouse at {warehouse.location} has to be confirmed."
        )
    for table in (*AUDITED_TABLES, *MART_TABLES, REJECTED_WORK, ORPHAN_FACTS):
        warehouse.clear(table)
    warehouse.mart_is_whole = True
    log_truncates(warehouse, AUDITED_TABLES, truncated_at)
    warehouse.publish()


def init_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Initialize a warehouse from the stored tables and list its tables and views with their row counts.

    Setup runs twice to simulate a restarted deployment; the second run is a no-op.
    """
    warehouse = create_warehouse(spark, warehouse_dir, data_dir)
    warehouse = create_warehouse(spark, warehouse.location, data_dir)
    register_views(warehouse, as_of)
    objects = {
        f"{table.path}/table": warehouse.read(table) for table in WAREHOUSE_TABLES
    }
    objects |= {f"cdm/{view}/view": spark.table(view) for view in VIEWS}
    parts = split("object", "/")
    object_cols = [
        parts[index].alias(name)
        for index, name in enumerate(("layer", "object_name", "kind"))
    ]
    return count_rows(objects, "object").select(*object_cols, "row_count")


def reset_warehouse(
    spark: SparkSession,
    data_dir: str,
    truncated_at: datetime = scheduled_start(RUN_DATE),
) -> DataFrame:
    """Truncate a clone of the stored tables and mart.

    Returns each table's row counts before and after, and its number of TRUNCATE audit entries.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, DETAIL_TABLES)
    run_concurrently(
        spark,
        *(
            partial(warehouse.replace, tier, read_tier(source, tier))
            for tier in STORED_TIERS
        ),
    )
    warehouse.publish()

    def count_table_rows(count_col: str) -> DataFrame:
        reader = warehouse.reopen()
        tables = {
            STORED_TIERS.get(table, table).name: reader.read(table)
            for table in (*DETAIL_TABLES, *STORED_TIERS)
        }
        return count_rows(tables, "table_name", count_col)

    counts_before = count_table_rows("rows_before")
    truncate_for_reload(warehouse, truncated_at, confirmed=True)
    truncate_counts = (
        warehouse.read(AUDIT_LOG)
        .filter(col("action_name") == "TRUNCATE")
        .groupBy(col("audited_table").alias("table_name"))
        .agg(count("*").alias("truncate_entries"))
    )
    return (
        counts_before.join(count_table_rows("rows_after"), "table_name")
        .join(truncate_counts, "table_name", "left")
        .fillna(0)
    )
