"""Import a stored mart and reconcile it against the facts it has consumed."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, when, year

from hourledger.defaults import MART_DATE
from hourledger.functions.dates import before_month, retention_cutoff
from hourledger.operators.joins import bloom_anti_join
from hourledger.plans import state
from hourledger.plans.mart import MART_DIMENSIONS, read_mart, tier_boundary
from hourledger.quality.mart import get_valid_mart_rows, get_invalid_mart_rows
from hourledger.schemas import (
    FACTS,
    HISTORY_MART,
    LOAD_INFO,
    RECENT_MART,
    STORED_TIERS,
    Table,
)
from hourledger.session import run_concurrently
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse
from hourledger.star import EMPLOYEE, Star

INVALID_MART_ROWS = Table("quarantine", "invalid_mart_rows")
MART_FINDINGS = Table("quarantine", "mart_findings")

GROUP_KEYS = [*EMPLOYEE, "topic", "year", "month"]
HOURS_TOLERANCE = 0.001


def take_over_mart(warehouse: Warehouse, source: FolderSource) -> None:
    """Overwrite both warehouse tiers with the valid rows of a stored mart and quarantine the invalid rows."""
    run_concurrently(
        source.spark,
        *(partial(source.read_checked, table) for table in STORED_TIERS.values()),
    )
    run_concurrently(
        source.spark,
        partial(warehouse.replace, INVALID_MART_ROWS, get_invalid_mart_rows(source)),
        *(
            partial(warehouse.replace, tier, get_valid_mart_rows(source, tier))
            for tier in STORED_TIERS
        ),
    )


def find_discrepancies(warehouse: Warehouse) -> DataFrame:
    """Return the groups whose mart hours differ from the facts up to the cursor, classified by ``finding``."""
    consumed = warehouse.read(FACTS).filter(
        col("fact_id") <= state.saved_cursor(warehouse.read(LOAD_INFO))
    )
    facts = (
        Star(warehouse, consumed)
        .totals(*EMPLOYEE, "topic", "month_start")
        .withColumnRenamed("hours", "booked")
    )
    facts = facts.withColumns(
        {"year": year("month_start"), "month": month("month_start")}
    )
    combined = read_mart(warehouse).unionByName(facts, allowMissingColumns=True)
    metrics = {
        "mart_rows": count("tier"),
        "fact_rows": coalesce(F.sum("entries"), lit(0)),
        "mart_hours": F.sum("hours"),
        "fact_hours": F.sum("booked"),
    }
    groups = combined.groupBy(*GROUP_KEYS).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    mart_hours = col("mart_hours")
    fact_hours = col("fact_hours")
    finding = (
        when(col("fact_rows") == 0, "only_in_mart")
        .when(col("mart_rows") == 0, "only_in_facts")
        .when(
            (mart_hours != fact_hours)
            & (F.abs(mart_hours - fact_hours) > HOURS_TOLERANCE),
            "differs",
        )  # NaN exceeds any tolerance
    )
    return groups.select(*GROUP_KEYS, finding.alias("finding"), *metrics).dropna(
        subset="finding"
    )


def repair_mart(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Replace each mismatched group with one row recomputed from its facts, and publish the findings.

    Other rows and the cursor are unchanged. ``run_date`` determines the tier boundary only if no load has saved one.
    """
    findings = warehouse.replace(MART_FINDINGS, find_discrepancies(warehouse))
    corrections = findings.filter("fact_rows > 0").select(
        *GROUP_KEYS, col("fact_hours").alias("hours")
    )
    is_history = before_month(tier_boundary(warehouse) or retention_cutoff(run_date))

    def repair_tier(tier: Table, tier_corrections: DataFrame) -> None:
        warehouse.replace(
            tier,
            bloom_anti_join(
                warehouse.read(tier), findings.select(*GROUP_KEYS), GROUP_KEYS
            ).unionByName(tier_corrections),
        )

    run_concurrently(
        warehouse.spark,
        partial(repair_tier, RECENT_MART, corrections.filter(~is_history)),
        partial(repair_tier, HISTORY_MART, corrections.filter(is_history)),
    )
    cursor = state.saved_cursor(warehouse.read(LOAD_INFO))
    warehouse.mart_is_whole = (
        warehouse.read(FACTS).filter(col("fact_id") > cursor).isEmpty()
    )
    warehouse.publish()
    return findings


def reconcile_mart(
    spark: SparkSession,
    data_dir: str,
    run_date: date = MART_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write a repaired copy of the stored mart and return the groups that did not match the facts."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(
        source, [FACTS, *MART_DIMENSIONS, LOAD_INFO], warehouse_dir
    )
    take_over_mart(warehouse, source)
    return repair_mart(warehouse, run_date)
