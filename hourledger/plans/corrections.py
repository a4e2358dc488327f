"""Correct earlier loads by retrying rejected rows and restating stale facts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hourledger.audit.trail import log_changes
from hourledger.defaults import RUN_DATE
from hourledger.forms import TIMESHEET
from hourledger.operators.joins import lookup_join, bloom_anti_join
from hourledger.plans import state
from hourledger.plans.dimensions import RATES, STAFF, add_work_info, merge_list
from hourledger.plans.facts import (
    REJECTED_WORK,
    build_watermark_updates,
    append_facts,
    keep_rejects,
)
from hourledger.plans.mart import extend_mart, recompute_mart
from hourledger.plans.pricing import is_matched, match_versions
from hourledger.quality.gate import require_sound_changes
from hourledger.schemas import (
    AUDITED_TABLES,
    DATES,
    EMPLOYEES,
    FACTS,
    LOAD_INFO,
    STANDARD_POINTS,
    UNIQUE_KEYS,
    WORKS_INFO,
    Table,
)
from hourledger.session import materialize, run_concurrently
from hourledger.sources.delivery import Delivery
from hourledger.sources.folder import FolderSource, TableSource
from hourledger.sources.warehouse import Warehouse
from hourledger.star import Star, partition_by_work_month, work_month

RECOVERED_WORK = Table("quarantine", "recovered_work")

HOURS_TOLERANCE = 0.000001


def retry_rejects(warehouse: Warehouse) -> DataFrame:
    """Move rejected rows that now match both an employee and a rate version to ``RECOVERED_WORK``, and return them.

    Watermarks are ignored because they have already advanced past these rows.
    """
    rejects = warehouse.read(REJECTED_WORK).drop("outcome")
    retried = materialize(
        match_versions(
            rejects, warehouse.read(EMPLOYEES), warehouse.read(STANDARD_POINTS)
        )
    )
    warehouse.clear(REJECTED_WORK)
    recovered, _ = run_concurrently(
        warehouse.spark,
        partial(warehouse.append, RECOVERED_WORK, retried.filter(is_matched())),
        partial(keep_rejects, warehouse, retried.filter(~is_matched()), retried),
    )
    return recovered


def stale_facts(source: TableSource) -> DataFrame:
    """Return facts whose dimension versions or hours differ from a new point-in-time lookup on their work date.

    Each row has the corrected values in the usual columns, the stored values in ``old_`` columns, and its amounts.
    Facts with a missing dimension row or no matching version are skipped.
    """
    star = Star(source)
    column_renames = {
        "emp_id": "old_emp_id",
        "standard_point_id": "old_standard_point_id",
        "standard_hours": "old_hours",
        "calendar_date": "work_date",
        "standard_id": "standard_point",
    }
    facts = star.joined(
        star.dates,
        star.amounts,
        star.points,
        star.employees.select("emp_id", "service_number"),
    )
    facts = materialize(
        facts.drop("month_start", "ratio").withColumnsRenamed(column_renames)
    )
    old = col("old_hours")
    new = col("standard_hours")
    is_stale = (
        (col("emp_id") != col("old_emp_id"))
        | (col("standard_point_id") != col("old_standard_point_id"))
        | (
            (old != new) & (F.abs(old - new) > HOURS_TOLERANCE)
        )  # != is needed: NaN - NaN exceeds any tolerance
    )
    return match_versions(
        facts, source.read(EMPLOYEES), source.read(STANDARD_POINTS)
    ).filter(is_matched() & is_stale)


def restate(warehouse: Warehouse) -> DataFrame:
    """Correct stale facts, preserving their ids and inserting any missing work attributes. Return the corrections.

    Only the month partitions that contain stale facts are rewritten.
    """
    stale = materialize(stale_facts(warehouse))
    if not stale.isEmpty():
        star = Star(warehouse, stale)
        lines = materialize(
            star.joined(star.works.select("work_id", "work_text")).drop("work_id")
        )
        works = add_work_info(warehouse, lines).rows
        corrected = lookup_join(
            lines, works, UNIQUE_KEYS[WORKS_INFO], salt_by=["fact_id"]
        )
        corrected = materialize(corrected.select(*FACTS.columns))
        months = [
            row[0] for row in stale.select(work_month("work_date")).distinct().collect()
        ]
        affected_folders = warehouse.folders_holding(FACTS, months)
        unchanged = bloom_anti_join(
            warehouse.read(FACTS, affected_folders),
            corrected.select("fact_id"),
            ["fact_id"],
        )
        warehouse.link(
            FACTS,
            [
                folder
                for folder in warehouse.folders(FACTS)
                if folder not in affected_folders
            ],
        )
        warehouse.append(
            FACTS,
            partition_by_work_month(
                unchanged.unionByName(corrected), warehouse.read(DATES)
            ),
        )
    return stale


def load_recovered_work(
    warehouse: Warehouse, run_date: date, audit_time: datetime
) -> DataFrame:
    """Retry rejected rows, publish the recovered ones to the fact table and mart, and return the new facts.

    Watermarks are advanced past these rows, in case the load that rejected them added no facts and did not do so.
    """
    recovered = retry_rejects(warehouse)
    facts = append_facts(warehouse, recovered, recovered, ("log_id", "received_on"))
    state_entries = [
        extend_mart(warehouse, run_date).cursor,
        build_watermark_updates(warehouse, recovered, facts),
    ]
    _publish_with_audit(warehouse, state_entries, audit_time)
    return facts


def restate_warehouse(
    warehouse: Warehouse, run_date: date, audit_time: datetime
) -> DataFrame:
    """Correct stale facts, publish them with a rebuilt mart, and return the corrections."""
    corrections = restate(warehouse)
    consolidate_mart(warehouse, run_date, audit_time)
    return corrections


def consolidate_mart(
    warehouse: Warehouse, run_date: date, audit_time: datetime
) -> None:
    """Rebuild the mart from all facts and publish it, replacing per-load partial sums with one row per group."""
    _publish_with_audit(
        warehouse, [recompute_mart(warehouse, run_date).cursor], audit_time
    )


def _publish_with_audit(
    warehouse: Warehouse, state_entries: list[DataFrame | None], audit_time: datetime
) -> None:
    state.save_state(warehouse, state_entries)
    write_audit_log = partial(
        log_changes, warehouse, audit_time, warehouse.pending_changes(AUDITED_TABLES)
    )
    run_concurrently(
        warehouse.spark, partial(require_sound_changes, warehouse), write_audit_log
    )
    warehouse.publish()


def retry_rejected_work(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """On a clone of the stored tables, quarantine unmatched rows, merge the latest dimension snapshots and retry.

    Returns the recovered rows with their position, rate and standard hours.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [EMPLOYEES, STANDARD_POINTS, LOAD_INFO])
    delivery = Delivery.from_tables(source, run_date)
    new_rows = state.filter_after_watermark(
        TIMESHEET.valid(delivery.work_log), state.work_marks(warehouse.read(LOAD_INFO))
    )
    keep_rejects(warehouse, new_rows, new_rows)
    watermarks = run_concurrently(
        spark,
        partial(merge_list, warehouse, STAFF, delivery.staff, run_date),
        partial(merge_list, warehouse, RATES, delivery.rates, run_date),
    )
    recovered, _ = run_concurrently(
        spark,
        partial(retry_rejects, warehouse),
        partial(state.save_state, warehouse, watermarks),
    )
    warehouse.publish()
    return recovered.select("log_id", "position_name", "ratio", "standard_hours")


def restate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On a clone of the stored tables, restate facts invalidated by a backdated change or an edit."""
    tables = [FACTS, EMPLOYEES, DATES, WORKS_INFO, STANDARD_POINTS]
    warehouse = Warehouse.cloned_from(FolderSource(spark, data_dir), tables)
    corrections = restate(warehouse)
    warehouse.publish()
    return corrections.select(
        "fact_id",
        "old_emp_id",
        col("emp_id").alias("new_emp_id"),
        "old_standard_point_id",
        col("standard_point_id").alias("new_standard_point_id"),
        "old_hours",
        col("standard_hours").alias("new_hours"),
    )
