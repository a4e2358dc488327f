"""Monthly data mart: hours per employee, topic and month, split into recent and history tiers.

Each load appends aggregates of its own facts, so a month may have several partial rows until the mart is rebuilt.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from hourledger.defaults import REPORT_DATE
from hourledger.functions.dates import before_month, retention_cutoff
from hourledger.operators.constraints import find_orphan_keys
from hourledger.operators.keyed import union_all
from hourledger.plans import state
from hourledger.schemas import (
    DATES,
    EMPLOYEES,
    FACTS,
    HISTORY_MART,
    LOAD_INFO,
    MART_STATE,
    MART_TABLES,
    RECENT_MART,
    TOPICS,
    Table,
)
from hourledger.session import materialize, run_concurrently
from hourledger.sources.folder import FolderSource, TableSource
from hourledger.sources.warehouse import Warehouse
from hourledger.star import Star

ORPHAN_FACTS = Table("quarantine", "orphan_facts", f"{FACTS.ddl}, missing_from string")
MART_DIMENSIONS = (EMPLOYEES, TOPICS, DATES)
TIER_BOUNDARY = "recent_tier"

ROLL_OVER_DATES = (date(2024, 12, 15), date(2025, 1, 15), date(2025, 3, 5))


@dataclass(frozen=True)
class MartLoadResult:
    """The ``rows`` appended by a load, labeled by tier, and the state entry that advances the cursor."""

    rows: DataFrame
    cursor: DataFrame


def read_mart(source: TableSource) -> DataFrame:
    """Return the union of the recent and history tiers, with a ``tier`` column."""
    return _with_tiers(source.read(RECENT_MART), source.read(HISTORY_MART))


def _with_tiers(recent: DataFrame, history: DataFrame) -> DataFrame:
    return recent.withColumn("tier", lit("recent")).unionByName(
        history.withColumn("tier", lit("history"))
    )


def tier_boundary(warehouse: Warehouse) -> date | None:
    """Return the start date of the recent tier as of the last load, or None if none is saved."""
    if not warehouse.folders(MART_STATE):
        return None
    return state.get_saved_date(warehouse.read(MART_STATE), TIER_BOUNDARY, "first_day")


def roll_over(warehouse: Warehouse, run_date: date) -> date:
    """Move months before the retention cutoff to history and return the start date of the recent tier.

    The boundary is persisted and never moves back, so rows move once a month and no month is in both tiers.
    """
    cutoff = retention_cutoff(run_date)
    saved_cutoff = tier_boundary(warehouse)
    if saved_cutoff and saved_cutoff >= cutoff:
        return saved_cutoff
    if warehouse.folders(RECENT_MART):
        recent = warehouse.read(RECENT_MART)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append, HISTORY_MART, recent.filter(before_month(cutoff))
            ),
            partial(
                warehouse.replace, RECENT_MART, recent.filter(~before_month(cutoff))
            ),
        )
    state.save_state(
        warehouse,
        [state.build_date_entry(warehouse.spark, TIER_BOUNDARY, "first_day", cutoff)],
        MART_STATE,
    )
    return cutoff


def find_orphan_facts(source: TableSource, facts: DataFrame) -> DataFrame:
    """Return facts with unmatched dimension keys, listing those dimensions in ``missing_from``.

    The orphan keys are computed first. There are usually few, which avoids shuffling the facts.
    """
    dimensions = {table.id_column: source.read(table) for table in MART_DIMENSIONS}
    orphan_keys = materialize(find_orphan_keys(facts, dimensions))
    for table in MART_DIMENSIONS:
        ids = orphan_keys.filter(col("column_name") == table.id_column)
        ids = ids.select(
            col("missing_id").alias(table.id_column), lit(table.name).alias(table.name)
        )
        facts = facts.join(ids, table.id_column, "left")
    missing_from = concat_ws(",", *(table.name for table in MART_DIMENSIONS))
    return facts.withColumn("missing_from", missing_from).filter(
        col("missing_from") != ""
    )


def append_to_mart(
    warehouse: Warehouse, facts: DataFrame, run_date: date
) -> MartLoadResult:
    """Roll over the tiers, append the monthly aggregates of ``facts`` and quarantine orphan facts."""

    def append_aggregates() -> DataFrame:
        cutoff, aggregates = run_concurrently(
            warehouse.spark,
            partial(roll_over, warehouse, run_date),
            partial(
                materialize,
                Star(warehouse, facts)
                .monthly_sums()
                .sortWithinPartitions("year", "month"),
            ),
        )
        written = run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append, RECENT_MART, aggregates.filter(~before_month(cutoff))
            ),
            partial(
                warehouse.append, HISTORY_MART, aggregates.filter(before_month(cutoff))
            ),
        )
        return _with_tiers(*written)

    mart_rows, _ = run_concurrently(
        warehouse.spark,
        append_aggregates,
        lambda: warehouse.append(ORPHAN_FACTS, find_orphan_facts(warehouse, facts)),
    )
    return MartLoadResult(mart_rows, build_cursor_entry(facts))


def read_new_facts(warehouse: Warehouse) -> DataFrame:
    """Read the facts after the cursor, skipping file listing for folders fully consumed by an earlier call."""
    new_folders = warehouse.folders_after(
        FACTS, warehouse.notes.get("last_folder_in_mart")
    )
    warehouse.notes["last_folder_in_mart"] = next(
        reversed(warehouse.folders(FACTS)), None
    )
    return warehouse.read(FACTS, new_folders).filter(
        col("fact_id") > state.saved_cursor(warehouse.read(LOAD_INFO))
    )


def build_cursor_entry(facts: DataFrame) -> DataFrame:
    """Build the state entry that advances the cursor to the highest ``fact_id`` in ``facts``."""
    return state.build_max_value_entry(facts, "fact_id", state.MART_CURSOR, "last_id")


def extend_mart(warehouse: Warehouse, run_date: date) -> MartLoadResult:
    """Incrementally load the mart from the facts after the cursor."""
    return append_to_mart(warehouse, read_new_facts(warehouse), run_date)


def recompute_mart(warehouse: Warehouse, run_date: date) -> MartLoadResult:
    """Rebuild the mart from all facts, with one row per group."""
    for table in (*MART_TABLES, ORPHAN_FACTS):
        warehouse.clear(table)
    warehouse.mart_is_whole = True
    return append_to_mart(warehouse, warehouse.read(FACTS), run_date)


def _publish(warehouse: Warehouse, result: MartLoadResult) -> DataFrame:
    state.save_state(warehouse, [result.cursor])
    warehouse.publish()
    return result.rows


def load_mart(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Run an incremental mart load on a clone of the stored tables and return the new rows."""
    warehouse = Warehouse.cloned_from(
        FolderSource(spark, data_dir), [FACTS, *MART_DIMENSIONS, LOAD_INFO]
    )
    return _publish(warehouse, extend_mart(warehouse, run_date))


def rebuild_mart(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Rebuild the full mart in a clone of the stored tables and return it."""
    warehouse = Warehouse.cloned_from(
        FolderSource(spark, data_dir), [FACTS, *MART_DIMENSIONS]
    )
    return _publish(warehouse, recompute_mart(warehouse, run_date))


def mart_roll_over(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = ROLL_OVER_DATES
) -> DataFrame:
    """Track tier rollover across three loads: facts up to the stored cursor, the remaining facts, and an empty batch.

    Returns the tier, row count and hours of every month after each load.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [FACTS, *MART_DIMENSIONS])
    is_consumed = col("fact_id") <= state.saved_cursor(source.read(LOAD_INFO))
    loads = zip(run_dates, (is_consumed, ~is_consumed, lit(False)), strict=True)
    snapshots = []
    for load_no, (run_date, batch_filter) in enumerate(loads, start=1):
        _publish(
            warehouse,
            append_to_mart(
                warehouse, warehouse.read(FACTS).filter(batch_filter), run_date
            ),
        )
        snapshots.append(
            read_mart(warehouse.reopen()).withColumn("load_no", lit(load_no))
        )
    by_month = union_all(snapshots).groupBy("load_no", "year", "month", "tier")
    return by_month.agg(count("*").alias("mart_rows"), F.sum("hours").alias("hours"))
