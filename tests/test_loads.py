"""Test load guarantees: idempotency, validation, corrections, and backup and restore."""

from datetime import datetime
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, json_object_keys, size

from hourledger.cli import main
from hourledger.forms import RATE_CARD, TIMESHEET
from hourledger.plans import (
    backup,
    corrections,
    mart,
    publishing,
    reconciling,
    setup,
    staging,
    state,
)
from hourledger.plans.dimensions import RATES, STAFF, merge_list
from hourledger.plans.facts import (
    REJECTED_WORK,
    advance_work_marks,
    load_facts,
    load_work,
)
from hourledger.plans.refresh import (
    Cancelled,
    RunOptions,
    catch_up,
    refresh_from_tables,
)
from hourledger.quality.gate import ConstraintViolation, require_sound_changes
from hourledger.quality.stored import check_stored_rows
from hourledger.schemas import (
    AUDIT_LOG,
    DATES,
    DETAIL_TABLES,
    EMPLOYEES,
    FACTS,
    LOAD_INFO,
    MART_TABLES,
    RATE_SNAPSHOTS,
    RECENT_MART,
    STAFF_SNAPSHOTS,
    STAGED_RATES,
    STAGED_WORK_LOG,
    STANDARD_POINTS,
    TOPICS,
    WORK_LOG,
)
from hourledger.sources.folder import FolderSource, SchemaMismatch
from hourledger.sources.store import Store, part_of
from hourledger.sources.warehouse import Warehouse
from tests.building import create_arrow_table, day, create_df, write_tables
from tests.comparing import collect_sorted_rows

RUN_DATE = day("2025-06-15")
MORNING = datetime(2025, 6, 15, 6)
HIRED = day("2020-01-01")
JANUARY = day("2025-01-10")
MAY = day("2025-05-05")


def make_work_log_row(
    log_id: int, service_number: str | None, sheets: float = 2.0
) -> tuple:
    return (
        log_id,
        "sector.xlsx",
        log_id + 1,
        RUN_DATE,
        service_number,
        "any name",
        MAY,
        sheets,
        None,
        "T2",
        "1.1",
        "draft",
    )


TABLES = {
    "dm_employees": [(1, "001", "Ann", "engineer", HIRED, None)],
    "dm_standard_points": [(1, "1.1", 0.5, "drawing", HIRED, None)],
    "dm_topics": [(1, "T1")],
    "dm_dates": [(1, JANUARY, 2025, 1, 10)],
    "dm_works_info": [(1, 4.0, 0.0, 1, "draft")],
    "fct_works": [(1, 1, 1, 1, 1, 2.0), (2, 1, 1, 1, 1, 99.0), (3, 77, 1, 1, 1, 8.0)],
    "load_info": [
        (1, "employees_last_date", '{"last_date": "2020-01-01"}'),
        (2, "unrelated", '{"keep": "me"}'),
    ],
    "audit_log": [
        (
            1,
            "INSERT",
            "dm_topics",
            datetime(2025, 1, 11),
            '{"topic_id":1,"topic_name":"T1"}',
        )
    ],
    "staff_snapshots": [(1, RUN_DATE, "001", "Ann", "lead", day("2025-01-01"))],
    "work_log": [
        make_work_log_row(1, "001"),
        make_work_log_row(2, "002"),
        make_work_log_row(3, None),
        make_work_log_row(4, "001", -1.0),
    ],
}


@pytest.fixture
def source(spark, tmp_path) -> FolderSource:
    return FolderSource(spark, write_tables(tmp_path / "tables", **TABLES))


@pytest.fixture
def warehouse(source, tmp_path) -> Warehouse:
    return Warehouse.cloned_from(source, DETAIL_TABLES, str(tmp_path / "warehouse"))


def read_table_rows(
    store: Store, tables=(*DETAIL_TABLES, *MART_TABLES, REJECTED_WORK)
) -> dict:
    reader = store.reopen()
    return {table.path: collect_sorted_rows(reader.read(table)) for table in tables}


def test_refresh_is_atomic_and_idempotent(spark, source, warehouse):
    def cancel_after_state(step: str) -> None:
        if step == "state":
            raise Cancelled(step)

    baseline = Warehouse.cloned_from(source, DETAIL_TABLES)
    before = read_table_rows(warehouse)
    refresh_from_tables(spark, source.location, baseline.location, RUN_DATE)
    expected = read_table_rows(baseline)
    with pytest.raises(Cancelled):
        refresh_from_tables(
            spark,
            source.location,
            warehouse.location,
            RUN_DATE,
            RunOptions(after_step=cancel_after_state),
        )
    assert read_table_rows(warehouse) == before != expected
    folders = []
    for _ in ("retry", "rerun"):
        refresh_from_tables(spark, source.location, warehouse.location, RUN_DATE)
        assert read_table_rows(warehouse) == expected
        folders.append(
            [
                warehouse.reopen().folders(table)
                for table in (FACTS, AUDIT_LOG, *MART_TABLES)
            ]
        )
    assert folders[0] == folders[1]
    assert (2, "unrelated", '{"keep": "me"}') in expected[LOAD_INFO.path]


@pytest.mark.parametrize("stored_copies", [1, 2])
def test_facts_join_to_existing_shared_and_unique_work_attributes(
    spark, tmp_path, configure, stored_copies
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sheets_by_log_id = {1: 4.0, 2: 2.0, 3: 2.0, 4: 6.0}
    overrides = {
        "dm_works_info": [(n + 1, 4.0, 0.0, 1, "draft") for n in range(stored_copies)],
        "work_log": [
            make_work_log_row(0, "002"),
            *(
                make_work_log_row(log_id, "001", amount)
                for log_id, amount in sheets_by_log_id.items()
            ),
        ],
    }
    facts_df = load_facts(spark, write_tables(tmp_path, **TABLES | overrides))
    assert collect_sorted_rows(facts_df, "log_id", "amount_sheets") == [(1, 4.0)] * (
        stored_copies - 1
    ) + list(sheets_by_log_id.items())


@pytest.mark.parametrize(
    "more_lines", [[], [make_work_log_row(5, "001")]], ids=["same files", "other files"]
)
def test_retry_reuses_facts_from_cancelled_run_only_if_input_is_unchanged(
    spark, source, warehouse, more_lines
):
    def cancel_after_facts(step: str) -> None:
        if step == "facts":
            raise Cancelled(step)

    with pytest.raises(Cancelled):
        refresh_from_tables(
            spark,
            source.location,
            warehouse.location,
            RUN_DATE,
            RunOptions(after_step=cancel_after_facts),
        )
    if more_lines:
        pq.write_table(
            create_arrow_table(WORK_LOG, TABLES["work_log"] + more_lines),
            source.path_of(WORK_LOG),
        )
    result = refresh_from_tables(spark, source.location, warehouse.location, RUN_DATE)
    assert collect_sorted_rows(result.facts, "log_id") == [
        (1,),
        *(row[:1] for row in more_lines),
    ]
    assert warehouse.reopen().read(FACTS).count() == 4 + len(more_lines)
    output_dirs = list(
        Path(warehouse.location.removeprefix("file:"), FACTS.path).iterdir()
    )
    assert len(output_dirs) == (2 if more_lines else 1)


def make_work_log_row_for_month(
    month: int, log_id: int, service_number: str | None
) -> tuple:
    """Build a work log row whose work date and received date are the fifth of the given month."""
    return tuple(
        MAY.replace(month=month) if value in (MAY, RUN_DATE) else value
        for value in make_work_log_row(log_id, service_number)
    )


def test_catch_up_writes_and_backs_up_each_staged_row_once(spark, source, warehouse):
    months = (3, 4, 5)
    rows = [
        make_work_log_row_for_month(month, month + id_offset, service_number)
        for month in months
        for id_offset, service_number in ((0, "001"), (10, None))
    ]
    pq.write_table(create_arrow_table(WORK_LOG, rows), source.path_of(WORK_LOG))
    metrics_df = catch_up(
        source, warehouse.location, [MAY.replace(month=month) for month in months]
    )
    assert collect_sorted_rows(metrics_df.select("new_facts")) == [(1,)] * 3
    reader = warehouse.reopen()
    last_backup = backup.latest_backup(spark, backup.default_backups_dir(warehouse))
    assert collect_sorted_rows(reader.read(STAGED_WORK_LOG), "log_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        reader.read(staging.get_quarantine_table(STAGED_WORK_LOG)), "log_id"
    ) == [(13,), (14,), (15,)]
    assert collect_sorted_rows(last_backup.read(STAGED_WORK_LOG), "log_id") == [
        (3,),
        (4,),
    ]
    for location, expected_count in (
        (warehouse.location, 3),
        (f"{backup.default_backups_dir(warehouse)}/*", 2),
    ):
        assert (
            spark.read.parquet(f"{location}/{STAGED_WORK_LOG.path}/*").count()
            == expected_count
        )


def test_catch_up_restages_all_rows_when_work_log_changes(source, warehouse):
    rows = [make_work_log_row_for_month(4, 1, "001")]
    pq.write_table(create_arrow_table(WORK_LOG, rows), source.path_of(WORK_LOG))

    def append_backdated_row(step: str) -> None:
        if step == "state" and len(rows) == 1:
            rows.append(make_work_log_row_for_month(3, 2, "001"))
            pq.write_table(create_arrow_table(WORK_LOG, rows), source.path_of(WORK_LOG))

    catch_up(
        source,
        warehouse.location,
        [MAY.replace(month=4), MAY],
        RunOptions(after_step=append_backdated_row),
    )
    assert collect_sorted_rows(warehouse.reopen().read(STAGED_WORK_LOG), "log_id") == [
        (1,),
        (2,),
    ]


def test_refresh_from_empty_tables_adds_no_data(spark, tmp_path):
    warehouse = setup.create_warehouse(spark, str(tmp_path / "warehouse"))
    refresh_from_tables(
        spark, write_tables(tmp_path / "tables"), warehouse.location, RUN_DATE
    )
    assert not any(
        warehouse.reopen().folders(table) for table in (*DETAIL_TABLES, RECENT_MART)
    )


def test_rejected_rows_are_loaded_once_after_employee_is_added(spark, tmp_path):
    state_rows = [(1, state.MART_CURSOR, '{"last_id": 900000000}')]
    source = FolderSource(
        spark, write_tables(tmp_path, **TABLES | {"load_info": state_rows})
    )
    warehouse = Warehouse.cloned_from(source, DETAIL_TABLES)
    assert (
        main(
            [
                "refresh",
                warehouse.location,
                "--tables",
                source.location,
                "--date",
                str(RUN_DATE),
            ]
        )
        == 0
    )

    warehouse = warehouse.reopen()
    staff_rows = [
        *TABLES["staff_snapshots"],
        (2, RUN_DATE, "002", "Bo", "clerk", day("2025-02-01")),
    ]
    merge_list(
        warehouse, STAFF, create_df(spark, STAFF_SNAPSHOTS, staff_rows), RUN_DATE
    )
    assert corrections.load_recovered_work(warehouse, RUN_DATE, MORNING).count() == 1
    assert corrections.retry_rejects(warehouse.reopen()).isEmpty()
    assert collect_sorted_rows(
        mart.read_mart(warehouse.reopen()), "service_number", "hours"
    ) == [("001", 1.0), ("002", 1.0)]


def test_rows_recovered_after_fully_rejected_load_are_not_reloaded(spark, tmp_path):
    source = FolderSource(
        spark, write_tables(tmp_path, **TABLES | {"dm_employees": []})
    )
    warehouse = Warehouse.cloned_from(source, DETAIL_TABLES)
    staged_df = TIMESHEET.valid(source.read(WORK_LOG))
    for _ in range(2):
        assert load_work(warehouse, staged_df).isEmpty()
    assert collect_sorted_rows(warehouse.read(REJECTED_WORK), "log_id") == [(1,), (2,)]

    merge_list(warehouse, STAFF, source.read(STAFF_SNAPSHOTS), RUN_DATE)
    assert corrections.load_recovered_work(warehouse, RUN_DATE, MORNING).count() == 1
    assert load_work(warehouse, staged_df).isEmpty()


def test_restatement_updates_in_place_and_leaves_no_stale_facts(
    spark, source, warehouse
):
    merge_list(warehouse, STAFF, source.read(STAFF_SNAPSHOTS), RUN_DATE)
    assert corrections.restate_warehouse(warehouse, RUN_DATE, MORNING).count() == 2
    reader = warehouse.reopen()
    assert collect_sorted_rows(reader.read(FACTS), "fact_id", "standard_hours") == [
        (1, 2.0),
        (2, 2.0),
        (3, 8.0),
    ]
    assert collect_sorted_rows(
        mart.read_mart(reader), "position_name", "hours", "tier"
    ) == [("lead", 4.0, "history")]
    assert (
        reader.read(AUDIT_LOG)
        .filter("audited_table = 'fct_works' AND action_name = 'UPDATE'")
        .count()
        == 2
    )
    assert corrections.stale_facts(reader).isEmpty()


def test_facts_with_nan_rate_are_not_permanently_stale(spark, tmp_path):
    overrides = {
        "dm_standard_points": [(1, "1.1", nan, "drawing", HIRED, None)],
        "fct_works": [(1, 1, 1, 1, 1, nan)],
    }
    assert corrections.stale_facts(
        FolderSource(spark, write_tables(tmp_path, **TABLES | overrides))
    ).isEmpty()


def test_staging_quarantines_invalid_rows_and_overwrites_on_rerun(
    spark, source, tmp_path
):
    location = str(tmp_path / "warehouse")
    for _ in range(2):
        staging.stage_work_log(spark, source.location, location)
    store = Store(spark, location)
    assert collect_sorted_rows(
        store.read(STAGED_WORK_LOG), "log_id", "amount_hours"
    ) == [(1, 0.0), (2, 0.0)]
    violations_df = store.read(staging.get_quarantine_table(STAGED_WORK_LOG)).select(
        "log_id", inline("violations")
    )
    assert collect_sorted_rows(violations_df) == [
        (3, "service_number", "required"),
        (4, "amount_sheets", "range"),
    ]
    staging.stage_work_log(spark, write_tables(tmp_path / "nothing"), location)
    assert store.reopen().read(STAGED_WORK_LOG).isEmpty()


def test_atomic_staging_leaves_all_tables_unchanged_on_invalid_row(spark, warehouse):
    def stage_batch(log_id: int, ratio: float) -> None:
        rates_df = create_df(
            spark, RATE_SNAPSHOTS, [(1, RUN_DATE, "1.1", ratio, "drawing", MAY)]
        )
        work_log_df = create_df(spark, WORK_LOG, [make_work_log_row(log_id, "001")])
        staging.stage_atomically(
            warehouse, {TIMESHEET: work_log_df, RATE_CARD: rates_df}
        )

    stage_batch(1, 0.5)
    before = read_table_rows(warehouse, [STAGED_WORK_LOG, STAGED_RATES])
    with pytest.raises(staging.InputValidationError) as exc_info:
        stage_batch(2, 0.0)
    assert collect_sorted_rows(exc_info.value.violations) == [
        ("rate_snapshots", 1, "ratio", "range")
    ]
    assert read_table_rows(warehouse, [STAGED_WORK_LOG, STAGED_RATES]) == before


def test_strict_refresh_fails_without_loading(source, warehouse):
    assert (
        main(["refresh", warehouse.location, "--tables", source.location, "--strict"])
        == 1
    )
    assert warehouse.reopen().folders(FACTS) == warehouse.folders(FACTS)
    assert warehouse.reopen().read(staging.REFUSALS).count() == 2


def test_maintenance_commands_run_in_sequence(spark, source, warehouse):
    def run_and_read_hours(command: str, *options: str) -> list[tuple]:
        assert main([command, warehouse.location, *options]) == 0
        return collect_sorted_rows(mart.read_mart(warehouse.reopen()), "month", "hours")

    database = publishing.reporting_database(spark)
    assert run_and_read_hours(
        "catch-up", "--tables", source.location, "--dates", str(RUN_DATE)
    ) == [(1, 101.0), (5, 1.0)]
    assert (
        run_and_read_hours("retry")
        == run_and_read_hours("rebuild-mart")
        == run_and_read_hours("backup")
        == [(1, 101.0), (5, 1.0)]
    )
    assert (
        run_and_read_hours("restate")
        == run_and_read_hours("publish", "--url", database.url)
        == [(1, 4.0), (5, 1.0)]
    )
    assert run_and_read_hours("reset", "--confirm") == []
    assert collect_sorted_rows(
        publishing.read_published_mart(database), "month", "hours"
    ) == [(1, 4.0), (5, 1.0)]


def test_missing_snapshot_is_noop_and_empty_snapshot_closes_all_versions(
    spark, warehouse
):
    assert merge_list(warehouse, STAFF, None, RUN_DATE) is None
    assert collect_sorted_rows(warehouse.read(EMPLOYEES), "active_to") == [(None,)]
    merge_list(warehouse, STAFF, create_df(spark, STAFF_SNAPSHOTS, []), RUN_DATE)
    assert collect_sorted_rows(warehouse.read(EMPLOYEES), "active_to") == [(RUN_DATE,)]


def test_watermarks_do_not_advance_when_no_rows_can_be_loaded(spark, tmp_path):
    state_rows = [(1, "works_last_dates", '{"001": "2025-01-10"}')]
    data_dir = write_tables(
        tmp_path, **TABLES | {"dm_standard_points": [], "load_info": state_rows}
    )
    assert collect_sorted_rows(advance_work_marks(spark, data_dir)) == [
        ("001", JANUARY, JANUARY)
    ]


def test_state_entry_size_stays_bounded_as_watermark_count_grows(spark, warehouse):
    for employee_count in (3_000, 20_000):
        work_dates_df = spark.range(employee_count).selectExpr(
            "string(id) AS service_number", "DATE '2025-05-05' AS work_date"
        )
        watermarks_df = state.advance_watermarks(
            state.work_marks(warehouse.read(LOAD_INFO)), work_dates_df
        )
        state.save_state(warehouse, [state.build_watermark_entries(watermarks_df)])
        assert state.work_marks(warehouse.read(LOAD_INFO)).count() == employee_count
    entry_sizes = (
        warehouse.read(LOAD_INFO)
        .select("state_id", size(json_object_keys("state_value")))
        .collect()
    )
    assert (
        len(dict(entry_sizes)) == len(entry_sizes)
        and max(dict(entry_sizes).values()) <= state.WATERMARKS_PER_ENTRY
    )


def test_mart_quarantines_orphans_and_loads_each_fact_once(warehouse):
    for run_date, expected_count in ((RUN_DATE, 1), (JANUARY, 0)):
        load = mart.extend_mart(warehouse, run_date)
        state.save_state(warehouse, [load.cursor])
        assert load.rows.count() == expected_count
    assert state.saved_cursor(warehouse.read(LOAD_INFO)) == 3
    assert collect_sorted_rows(mart.read_mart(warehouse), "hours", "tier") == [
        (101.0, "history")
    ]
    assert collect_sorted_rows(
        warehouse.read(mart.ORPHAN_FACTS), "fact_id", "missing_from"
    ) == [(3, "dm_employees")]


def test_constraints_are_enforced_only_on_new_rows(spark, warehouse):
    require_sound_changes(warehouse)
    warehouse.append(FACTS, create_df(spark, FACTS, [(4, 1, 404, 1, 1, -1.0)]))
    warehouse.append(
        TOPICS, create_df(spark, TOPICS, [(2, "twice"), (3, "twice"), (4, "x" * 51)])
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        require_sound_changes(warehouse)
    assert [
        violation.rpartition(" (")[0] for violation in str(exc_info.value).split("; ")
    ] == [
        "dm_topics.topic_name breaks too_long",
        "dm_topics.topic_name breaks unique",
        "fct_works.standard_hours breaks range",
        "fct_works.topic_id breaks foreign_key",
    ]


def test_existing_violations_do_not_block_closing_or_aggregating_rows(spark, tmp_path):
    invalid_tables = {
        "dm_standard_points": [(1, "п" * 21, 0.5, "drawing", HIRED, None)],
        "dm_dates": [(1, day("1999-01-10"), 1999, 1, 10)],
    }
    warehouse = Warehouse.cloned_from(
        FolderSource(spark, write_tables(tmp_path, **TABLES | invalid_tables)),
        DETAIL_TABLES,
    )
    merge_list(warehouse, RATES, create_df(spark, RATE_SNAPSHOTS, []), RUN_DATE)
    assert collect_sorted_rows(mart.extend_mart(warehouse, RUN_DATE).rows, "year") == [
        (1999,)
    ]
    require_sound_changes(warehouse)
    assert collect_sorted_rows(warehouse.read(STANDARD_POINTS), "active_to") == [
        (RUN_DATE,)
    ]


def test_duplicate_of_existing_key_and_invalid_mart_row_are_rejected(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.append(TOPICS, create_df(spark, TOPICS, TABLES["dm_topics"]))
    warehouse.append(
        RECENT_MART,
        create_df(spark, RECENT_MART, [("001", "Ann", "lead", "T1", 1999, 13, -5.0)]),
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        require_sound_changes(warehouse)
    assert [
        violation.rpartition(" (")[0] for violation in str(exc_info.value).split("; ")
    ] == [
        "dm_topics.topic_id breaks unique",
        "dm_topics.topic_name breaks unique",
        *(
            f"{RECENT_MART.name}.{column} breaks range"
            for column in ("hours", "month", "year")
        ),
    ]


def test_reconciliation_replaces_only_mismatched_groups(spark, tmp_path):
    group_key = ("001", "Ann", "engineer", "T1")
    august = day("2024-08-08")
    recent_rows = [
        (*group_key, 2025, 1, 100.0),
        (*group_key, 2025, 1, 1.0005),
        (*group_key, 2024, 12, 3.0),
        (*group_key, 2024, 13, 1.0),
    ]
    overrides = {
        "dm_dates": [*TABLES["dm_dates"], (2, august, 2024, 8, 8)],
        "fct_works": [
            *TABLES["fct_works"],
            (4, 1, 1, 2, 1, 7.0),
            (5, 1, 1, 2, 1, 50.0),
        ],
        "load_info": [(1, state.MART_CURSOR, '{"last_id": 4}')],
        "stored_mart_recent": [(n, *row) for n, row in enumerate(recent_rows)],
    }
    data_dir = write_tables(tmp_path, **TABLES | overrides)
    location = str(tmp_path / "copy")
    discrepancies_df = reconciling.reconcile_mart(
        spark, data_dir, warehouse_dir=location
    )
    assert collect_sorted_rows(discrepancies_df, "month", "finding") == [
        (8, "only_in_facts"),
        (12, "only_in_mart"),
    ]
    repaired = Warehouse.existing(spark, location)
    expected = [(1, "recent", 1.0005), (1, "recent", 100.0), (8, "history", 7.0)]
    assert (
        collect_sorted_rows(mart.read_mart(repaired), "month", "tier", "hours")
        == expected
    )
    assert collect_sorted_rows(
        repaired.read(reconciling.INVALID_MART_ROWS), "mart_row_id"
    ) == [(3,)]
    assert (
        collect_sorted_rows(repaired.read(LOAD_INFO)) == overrides["load_info"]
        and reconciling.find_discrepancies(repaired).isEmpty()
    )


def test_compaction_preserves_rows_and_restatement_rewrites_only_affected_partition(
    spark, warehouse
):
    warehouse.append(DATES, create_df(spark, DATES, [(2, MAY, 2025, 5, 5)]))
    warehouse.append(
        FACTS, create_df(spark, FACTS, [(4, 1, 1, 2, 1, 2.0), (5, 1, 1, 404, 1, 2.0)])
    )
    warehouse.publish()
    before = read_table_rows(warehouse, [FACTS, DATES])
    setup.compact(warehouse)
    assert (
        read_table_rows(warehouse, [FACTS, DATES]) == before
        and len(warehouse.folders(DATES)) == 1
    )
    january_dir, may_dir, undated_dir = warehouse.folders(FACTS)
    assert list(map(part_of, (january_dir, may_dir, undated_dir))) == [
        "2025-01",
        "2025-05",
        None,
    ]
    assert corrections.restate(warehouse).count() == 1
    warehouse.publish()
    assert may_dir in warehouse.folders(FACTS) and warehouse.read(FACTS).count() == 5
    assert {january_dir, may_dir} & set(warehouse.superseded_folders()) == {january_dir}


def test_check_stored_rows_counts_invalid_rows(spark, tmp_path):
    invalid_tables = {
        "dm_dates": [(1, JANUARY, 2025, 1, 10), (2, MAY, 2000, 13, 5)],
        "dm_topics": [(7, None), (8, "")],
    }
    result_df = check_stored_rows(
        spark, write_tables(tmp_path, **TABLES | invalid_tables)
    ).filter("invalid_rows > 0")
    assert collect_sorted_rows(result_df) == [
        ("dm_dates", 2, 1, 2),
        ("dm_topics", 2, 1, 7),
    ]


def test_reinitializing_warehouse_preserves_data(spark, source, tmp_path):
    warehouse = setup.create_warehouse(spark, str(tmp_path / "new"), source.location)
    assert read_table_rows(warehouse, DETAIL_TABLES) == {
        table.path: TABLES[table.name] for table in DETAIL_TABLES
    }
    warehouse.append(TOPICS, create_df(spark, TOPICS, [(2, "later")]))
    warehouse.publish()
    assert main(["init", warehouse.location, "--stored", source.location]) == 0
    assert warehouse.reopen().read(TOPICS).count() == 2


def test_schema_mismatch_prevents_warehouse_creation(spark, source, tmp_path):
    pq.write_table(create_arrow_table(TOPICS, []), source.path_of(FACTS))
    with pytest.raises(SchemaMismatch):
        setup.create_warehouse(spark, str(tmp_path / "new"), source.location)
    assert not (tmp_path / "new").exists()


def test_truncate_requires_confirmation_and_keeps_only_audit_log(spark, warehouse):
    warehouse.append(
        RECENT_MART,
        create_df(spark, RECENT_MART, [("001", "Ann", "lead", "T1", 2025, 5, 1.0)]),
    )
    with pytest.raises(ValueError, match="confirmed"):
        setup.truncate_for_reload(warehouse, MORNING)
    setup.truncate_for_reload(warehouse, MORNING, confirmed=True)
    after = read_table_rows(warehouse)
    audit_log = after.pop(AUDIT_LOG.path)
    assert not any(after.values())
    assert len({entry[0] for entry in audit_log}) == 8
    assert {(entry[1], *entry[3:]) for entry in audit_log[1:]} == {
        ("TRUNCATE", MORNING, None)
    }


def test_restore_reverts_changes_made_after_selected_backup(spark, warehouse):
    before = read_table_rows(warehouse)
    first_backup = backup.take_backup(warehouse, MORNING)
    warehouse.clear(FACTS)
    warehouse.append(
        REJECTED_WORK,
        create_df(
            spark, REJECTED_WORK, [(*make_work_log_row(9, "002"), "unknown_employee")]
        ),
    )
    warehouse.publish()
    backup.take_backup(warehouse, MORNING.replace(day=16))
    assert main(["restore", warehouse.location, "--backup", first_backup.location]) == 0
    assert read_table_rows(warehouse) == before


def test_incremental_backup_copies_only_new_data(spark, warehouse):
    backup.take_backup(warehouse, MORNING)
    warehouse.append(TOPICS, create_df(spark, TOPICS, [(2, "later")]))
    warehouse.publish()
    incremental_backup = backup.take_backup(warehouse, MORNING, incremental=True)
    assert (
        incremental_backup.notes["stamp"]
        == backup.take_backup(warehouse, MORNING).notes["stamp"]
        == "20250615060001"
    )
    copied_files = list(
        Path(incremental_backup.location.removeprefix("file:")).rglob("*.parquet")
    )
    assert sum(pq.read_metadata(file).num_rows for file in copied_files) == 1
    assert read_table_rows(incremental_backup, DETAIL_TABLES) == read_table_rows(
        warehouse, DETAIL_TABLES
    )


def test_restore_rejects_incomplete_or_corrupt_backup(spark, warehouse):
    complete_backup = backup.take_backup(warehouse, MORNING)
    backups_dir = backup.default_backups_dir(warehouse)
    incomplete_backup = Store(spark, f"{backups_dir}/20250616060000")
    incomplete_backup.append(TOPICS, warehouse.read(TOPICS))
    assert backup.latest_backup(spark, backups_dir).location == complete_backup.location
    with pytest.raises(backup.UnusableBackup, match="no finished backup"):
        backup.restore_backup(incomplete_backup.reopen(), warehouse.reopen())

    complete_backup.replace(FACTS, complete_backup.read(FACTS).filter("fact_id > 1"))
    with pytest.raises(backup.UnusableBackup, match="fct_works"):
        backup.restore_backup(complete_backup, warehouse.reopen())
    assert warehouse.reopen().version == warehouse.version
