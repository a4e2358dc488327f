"""Incrementally load timesheet lines into the fact table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, months_between, when

from hourledger.forms import ENTRY, TIMESHEET
from hourledger.functions.dates import RECENT_MONTHS
from hourledger.operators.joins import lookup_join, bloom_prefilter
from hourledger.operators.keyed import assign_ids, assign_stable_row_ids
from hourledger.plans import state
from hourledger.plans.dimensions import LINE_NO, add_dates, add_topics, add_work_info
from hourledger.plans.pricing import (
    LOADED,
    find_unmatched_candidates,
    join_employee_version,
    with_outcome,
    join_rate_version,
)
from hourledger.schemas import (
    AUDITED_TABLES,
    DATES,
    EMPLOYEES,
    FACTS,
    LOAD_INFO,
    STANDARD_POINTS,
    TOPICS,
    WORK_LOG,
    WORKS_INFO,
    Table,
)
from hourledger.session import fits_broadcast, materialize, run_concurrently
from hourledger.sources.folder import FolderSource
from hourledger.sources.warehouse import Warehouse
from hourledger.star import Star, work_month

REJECTED_WORK = Table("quarantine", "rejected_work", f"{WORK_LOG.ddl}, outcome string")


def append_facts(
    warehouse: Warehouse,
    rated: DataFrame,
    seen: DataFrame,
    line_key: Sequence[str] = ("log_id",),
) -> DataFrame:
    """Append and return facts for the lines from ``join_rate_version`` that match an employee and a rate version.

    Dimension members are inserted first: topics and dates from all lines in ``seen``, and work attributes from
    those with a rate version. ``line_key`` identifies a source line and is stored with each fact for lineage.
    Text columns are replaced with surrogate keys before the shuffle for the employee join.

    Facts are partitioned by work month. The few whose work date is far from their arrival date share a single
    partition, which every report scans, until the warehouse is compacted.
    """
    lines = assign_stable_row_ids(
        rated.filter(col("standard_point_id").isNotNull()), LINE_NO, line_key
    )
    topics, dates, work_info, cursor = run_concurrently(
        warehouse.spark,
        partial(add_topics, warehouse, seen),
        partial(add_dates, warehouse, seen),
        partial(add_work_info, warehouse, lines),
        partial(state.saved_cursor, warehouse.read(LOAD_INFO)),
    )
    is_timely = months_between("received_on", "work_date").between(0, RECENT_MONTHS)
    lookups = {
        "topic": topics.rows.withColumnRenamed("topic_name", "topic"),
        "work_date": dates.rows.select(
            "date_id", col("calendar_date").alias("work_date")
        ),
    }

    def join_dimension_id(df: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            df, lookups[join_key], [join_key], salt_by=["log_id"], probe=lines
        )

    resolved = lines.withColumn("is_timely", is_timely)
    if fits_broadcast(
        lookups["topic"]
    ):  # Join topics first so their names are dropped before any shuffle
        resolved = work_info.with_ids(join_dimension_id(resolved, "topic"))
    else:
        resolved = join_dimension_id(work_info.with_ids(resolved), "topic")
    resolved = join_dimension_id(resolved, "work_date")
    employee_versions = warehouse.read(EMPLOYEES).select(
        "service_number", "emp_id", "active_from"
    )
    resolved = resolved.select(
        *line_key,
        LINE_NO,
        "service_number",
        "work_date",
        "is_timely",
        *FACTS.columns[2:],
    )
    partition_month = when(col("is_timely"), work_month("work_date")).alias(
        FACTS.split_by
    )
    resolved = join_employee_version(resolved, employee_versions, probe=lines).select(
        *line_key, LINE_NO, *FACTS.columns[1:], partition_month
    )
    # A fact with an id at or below the cursor would never be loaded into the mart.
    last_id = max(warehouse.last_id(FACTS), cursor)
    if any(
        members.has_repeats for members in (topics, dates, work_info)
    ):  # Duplicate keys can fan out a line into several facts
        facts = assign_ids(resolved, "fact_id", last_id, line_key)
    else:
        facts = resolved.withColumn("fact_id", col(LINE_NO) + last_id)
    return warehouse.append(FACTS, facts, line_key)


def keep_rejects(warehouse: Warehouse, lines: DataFrame, tried: DataFrame) -> None:
    """Quarantine the ``lines`` that lack an employee or rate version, with the rejection reason.

    Previously rejected lines stay quarantined for retry unless they reappear in ``tried``, this load's input.
    """
    employees = warehouse.read(EMPLOYEES)
    standard_points = warehouse.read(STANDARD_POINTS)
    classified = with_outcome(
        lines.select(*WORK_LOG.columns), employees, standard_points, probe=tried
    )
    rejects = classified.filter(col("outcome") != LOADED)
    if warehouse.folders(REJECTED_WORK):
        quarantined = warehouse.read(REJECTED_WORK)
        join_keys = ["source_file", *ENTRY]
        retried_keys = bloom_prefilter(
            tried.select(*join_keys), quarantined, join_keys
        ).distinct()
        rejects = rejects.unionByName(
            quarantined.join(retried_keys, join_keys, "left_anti")
        )
    warehouse.replace(REJECTED_WORK, rejects)


def load_work(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Load or quarantine each staged line dated after its employee's watermark, and return the new facts."""
    new_lines = state.filter_after_watermark(
        staged, state.work_marks(warehouse.read(LOAD_INFO))
    )
    rated, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            join_rate_version(new_lines, warehouse.read(STANDARD_POINTS), "left").drop(
                "ratio"
            ),
            compact=True,
        ),
        partial(warehouse.note_last_ids, [TOPICS, DATES, WORKS_INFO, FACTS, LOAD_INFO]),
    )
    facts, _ = run_concurrently(
        warehouse.spark,
        partial(append_facts, warehouse, rated, staged),
        partial(
            keep_rejects,
            warehouse,
            find_unmatched_candidates(rated, warehouse.read(EMPLOYEES)),
            rated,
        ),
    )
    return facts


def load_work_and_marks(
    warehouse: Warehouse, staged: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Run ``load_work`` while concurrently computing the entries that ``build_watermark_updates`` would return."""
    folders_before = warehouse.folders(FACTS)
    facts, watermark_entries = run_concurrently(
        warehouse.spark,
        partial(load_work, warehouse, staged),
        partial(_build_watermark_entries, warehouse, staged),
    )
    return facts, (
        None if warehouse.folders(FACTS) == folders_before else watermark_entries
    )


def pending_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts appended by ``load_work`` since the last publish, including their ``log_id``."""
    return warehouse.read(
        replace(FACTS, ddl=f"{FACTS.ddl}, log_id bigint"),
        warehouse.pending_folders(FACTS)[1],
    )


def build_watermark_updates(
    warehouse: Warehouse, staged: DataFrame, loaded: DataFrame
) -> DataFrame | None:
    """Build state entries that advance each employee's watermark to their latest staged date, including rejects.

    If ``loaded`` is empty, e.g. because a snapshot is missing, return None so that the watermarks are unchanged
    and all lines can be retried.
    """
    return None if loaded.isEmpty() else _build_watermark_entries(warehouse, staged)


def _build_watermark_entries(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    return state.build_watermark_entries(
        state.advance_watermarks(state.work_marks(warehouse.read(LOAD_INFO)), staged)
    )


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new lines into a clone of the stored tables and return the new facts joined to their dimensions."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, AUDITED_TABLES)
    facts, watermark_entries = load_work_and_marks(
        warehouse, TIMESHEET.valid(source.read(WORK_LOG))
    )
    state.save_state(warehouse, [watermark_entries])
    warehouse.publish()
    star = Star(warehouse, facts)
    return star.joined(star.works, star.topics, star.dates).select(
        "log_id",
        "emp_id",
        "standard_point_id",
        "topic",
        col("calendar_date").alias("work_date"),
        "amount_sheets",
        "amount_hours",
        "work_text",
        "standard_hours",
    )


def advance_work_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the watermarks that a work log load would produce and return each employee's old and new watermark."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.cloned_from(source, [LOAD_INFO, EMPLOYEES, STANDARD_POINTS])
    staged = TIMESHEET.valid(source.read(WORK_LOG))
    old_watermarks = state.work_marks(warehouse.read(LOAD_INFO))
    classified = with_outcome(
        state.filter_after_watermark(staged, old_watermarks),
        warehouse.read(EMPLOYEES),
        warehouse.read(STANDARD_POINTS),
    )
    state.save_state(
        warehouse,
        [
            build_watermark_updates(
                warehouse, staged, classified.filter(col("outcome") == LOADED)
            )
        ],
    )
    warehouse.publish()
    new_watermarks = state.work_marks(warehouse.read(LOAD_INFO)).withColumnRenamed(
        "mark", "new_mark"
    )
    joined = new_watermarks.join(
        old_watermarks.withColumnRenamed("mark", "old_mark"), "service_number", "left"
    )
    return joined.select("service_number", "old_mark", "new_mark")
