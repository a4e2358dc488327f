"""End-to-end tests of three daily spreadsheet loads for a small company, with hand-calculated expected results."""

import json

import pytest
from pyspark.sql.functions import col

from hourledger.audit.replay import detect_drift
from hourledger.cli import main
from hourledger.forms import RATE_CARD, STAFF_LIST, TIMESHEET
from hourledger.plans import state
from hourledger.plans.backup import default_backups_dir, latest_backup
from hourledger.plans.facts import REJECTED_WORK
from hourledger.plans.mart import read_mart
from hourledger.plans.refresh import refresh_from_drop_folders, table_totals
from hourledger.plans.setup import create_warehouse, register_views
from hourledger.schemas import (
    AUDIT_LOG,
    AUDITED_TABLES,
    EMPLOYEES,
    FACTS,
    FOREIGN_KEYS,
    HISTORY_MART,
    LOAD_INFO,
    RECENT_MART,
    STAGED_RATES,
)
from hourledger.sources.warehouse import Warehouse
from hourledger.sources.workbooks import UNREADABLE_FILES
from tests.building import day, ods, prepend_headers, xlsx
from tests.comparing import collect_sorted_rows

RUN_DATES = [day("2024-11-20"), day("2024-12-10"), day("2025-03-05")]

ANN = ("001", "Ann", "engineer", day("2023-06-01"))
ANN_PROMOTED = ("001", "Ann", "lead", day("2024-12-01"))
BO = ("002", "Bo", "technician", day("2024-03-01"))
BO_REHIRED = ("002", "Bo", "technician", day("2025-03-01"))
CY = ("003", "Cy", "technician", day("2024-10-01"))
DI_BACKDATED = ("004", "Di", "technician", day("2024-09-15"))
STAFF_BY_RUN = [
    [ANN, BO, CY],
    [ANN_PROMOTED, CY, DI_BACKDATED],
    [ANN_PROMOTED, BO_REHIRED, CY, DI_BACKDATED],
]

HOURLY_RATE = ("0", 1, "hourly", day("2023-01-01"))
RATES_BY_RUN = [
    [HOURLY_RATE, ("1.1", 0.5, "drawing", day("2023-01-01"))],
    [HOURLY_RATE, ("1.1", 0.75, "drawing", day("2024-12-01"))],
]

TIMESHEET_ROWS = [
    (service_number, "any name", day(work_date), *rest)
    for service_number, work_date, *rest in [
        (
            "001",
            "2024-08-30",
            4,
            None,
            "T1",
            "1.1",
            "draft",
        ),  # Loaded directly into the history mart
        ("001", "2024-11-05", 10, None, "T1", "1.1", "draft"),
        (
            "001",
            "2024-11-05",
            10,
            None,
            "T1",
            "1.1",
            "draft",
        ),  # Duplicate rows are counted separately
        ("002", "2024-11-06", None, 8, None, None, "meeting"),
        ("003", "2024-09-30", 2, None, "T1", "1.1", "draft"),  # Before the hire date
        (
            "003",
            "2024-11-07",
            3,
            7,
            "T2",
            "1.1",
            "review",
        ),  # Sheet count takes precedence over hours
        ("999", "2024-11-07", 1, None, "T2", "1.1", "review"),
        ("002", "2024-11-08", 1, None, "T2", "9.9", "review"),
        (
            "001",
            "2024-11-05",
            6,
            None,
            "T1",
            "1.1",
            "draft",
        ),  # Late-arriving row dated exactly at the watermark
        ("001", "2024-11-25", 2, None, "T1", "1.1", "draft"),  # Old rate and position
        ("001", "2024-12-01", 10, None, "T1", "1.1", "draft"),  # New rate and position
        (
            "002",
            "2024-12-11",
            None,
            2.5,
            None,
            None,
            "meeting",
        ),  # After the termination date
    ]
]
# Timesheets are cumulative. Rows for employees 003 and 999 are missing from the second run and reappear in the third.
TIMESHEETS_BY_RUN = [
    TIMESHEET_ROWS[:8],
    [row for row in TIMESHEET_ROWS if row[0] < "003"],
    TIMESHEET_ROWS,
]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> list[Warehouse]:
    """Return the published warehouse snapshot after each run. The third run's rate card is a zero-byte file."""
    warehouse = create_warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    rate_cards = [
        *(xlsx(prepend_headers(RATE_CARD, rates)) for rates in RATES_BY_RUN),
        b"",
    ]
    drop_dir = tmp_path_factory.mktemp("drop")
    snapshots = []
    for run_date, staff_rows, rate_card, timesheet_rows in zip(
        RUN_DATES, STAFF_BY_RUN, rate_cards, TIMESHEETS_BY_RUN
    ):
        (drop_dir / "employees.xlsx").write_bytes(
            xlsx(prepend_headers(STAFF_LIST, staff_rows))
        )
        (drop_dir / "standard.xlsx").write_bytes(rate_card)
        (drop_dir / "headsectors_info_1.xlsx").write_bytes(
            xlsx(prepend_headers(TIMESHEET, timesheet_rows[:2]))
        )
        (drop_dir / "headsectors_info_2.ods").write_bytes(
            ods(prepend_headers(TIMESHEET, timesheet_rows[2:]))
        )
        refresh_from_drop_folders(spark, [str(drop_dir)], warehouse.location, run_date)
        snapshots.append(warehouse.reopen())
    return snapshots


def test_row_counts_and_total_hours_match_expected_after_each_run(runs):
    table_names = [
        "dm_dates",
        "dm_employees",
        "dm_standard_points",
        "dm_topics",
        "dm_works_info",
        "fct_works",
        "mart",
    ]
    counts_by_run = [
        [6, 3, 2, 3, 6, 5, 4],
        [9, 4, 3, 3, 8, 8, 7],
        [9, 5, 3, 3, 8, 8, 7],
    ]
    for warehouse, expected_counts, expected_hours in zip(
        runs, counts_by_run, [21.5, 32.5, 32.5]
    ):
        assert collect_sorted_rows(table_totals(warehouse)) == list(
            zip(table_names, expected_counts, [None] * 5 + [expected_hours] * 2)
        )


def test_old_months_move_to_history_mart_without_new_facts(runs):
    assert [
        (run.read(RECENT_MART).count(), run.read(HISTORY_MART).count()) for run in runs
    ] == [(3, 1), (6, 1), (0, 7)]


def test_watermarks_advance_and_persist_for_employees_missing_from_input(runs):
    staff_watermarks = [
        state.get_saved_date(run.read(LOAD_INFO), state.EMPLOYEES_WATERMARK)
        for run in runs
    ]
    assert staff_watermarks == [day("2024-10-01"), day("2024-12-01"), day("2025-03-01")]
    saved_watermarks = [
        collect_sorted_rows(state.work_marks(run.read(LOAD_INFO))) for run in runs
    ]
    work_watermarks = [
        [(service_number, f"{watermark:%m-%d}") for service_number, watermark in rows]
        for rows in saved_watermarks
    ]
    assert work_watermarks[0] == [
        ("001", "11-05"),
        ("002", "11-08"),
        ("003", "11-07"),
        ("999", "11-07"),
    ]
    assert (
        work_watermarks[1]
        == work_watermarks[2]
        == [("001", "12-01"), ("002", "12-11"), ("003", "11-07"), ("999", "11-07")]
    )


def test_rejected_rows_are_retained_with_rejection_reasons(runs):
    expected = [
        ("002", "unknown_standard"),
        ("003", "before_hire"),
        ("999", "unknown_employee"),
    ]
    assert [
        collect_sorted_rows(run.read(REJECTED_WORK), "service_number", "outcome")
        for run in runs
    ] == [expected] * 3


def test_unreadable_rate_card_is_reported_and_previous_rates_are_retained(runs):
    assert collect_sorted_rows(
        runs[2].read(UNREADABLE_FILES), "file_name", "status"
    ) == [("standard.xlsx", "unreadable")]
    assert (
        collect_sorted_rows(runs[2].read(STAGED_RATES))
        == collect_sorted_rows(runs[1].read(STAGED_RATES))
        != []
    )


def test_audit_log_records_only_changed_rows_with_before_and_after_images(runs):
    audit_dfs = [
        run.read(AUDIT_LOG).filter(col("audited_table") == EMPLOYEES.name)
        for run in runs
    ]
    assert [
        dict(audit_df.groupBy("action_name").count().collect())
        for audit_df in audit_dfs
    ] == [
        {"INSERT": 3},
        {"INSERT": 4, "UPDATE": 2},
        {"INSERT": 5, "UPDATE": 2},
    ]
    termination_entry = (
        audit_dfs[1].filter("action_name = 'UPDATE' AND row_data LIKE '%Bo%'").first()
    )
    row_images = json.loads(termination_entry.row_data)
    assert (
        row_images["NEW"] == row_images["OLD"] | {"active_to": "2024-12-10"}
        and row_images["OLD"]["active_to"] is None
    )
    assert str(termination_entry.action_ts) == "2024-12-10 06:00:00"


@pytest.mark.parametrize("table", AUDITED_TABLES, ids=lambda table: table.name)
def test_audit_log_replay_reconstructs_each_table(runs, table):
    assert detect_drift(runs[2].read(table), runs[2].read(AUDIT_LOG), table).isEmpty()


def test_each_run_backs_up_previous_warehouse_state(spark, runs):
    backup = latest_backup(spark, default_backups_dir(runs[2]))
    assert backup.notes["stamp"] == "20250305060000"
    for table in (EMPLOYEES, FACTS, RECENT_MART):
        assert collect_sorted_rows(backup.read(table)) == collect_sorted_rows(
            runs[1].read(table)
        )


def test_run_without_new_rows_adds_no_fact_or_dimension_folders(runs):
    assert all(
        runs[2].folders(table) == runs[1].folders(table)
        for table in (FACTS, *FOREIGN_KEYS[FACTS][1:])
    )


def test_work_views_include_row_number_year_and_month(spark, runs):
    register_views(runs[1], RUN_DATES[1])
    assert collect_sorted_rows(
        spark.table("works_this_month"), "line_no", "year", "month"
    ) == [(1, 2024, 12), (2, 2024, 12)]


def test_drop_folder_can_be_validated_against_warehouse_before_loading(
    spark, runs, tmp_path
):
    (tmp_path / "employees.xlsx").write_bytes(
        xlsx(prepend_headers(STAFF_LIST, [ANN_PROMOTED, CY]))
    )
    command = [
        "query",
        runs[2].location,
        "missing_keys",
        "--output",
        str(tmp_path / "found"),
    ]
    assert main(command) == 1
    assert main([*command, "--drop", str(tmp_path)]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "found"))) == [
        ("dm_employees", "002", day("2025-03-01"))
    ]


@pytest.mark.parametrize(
    "option", [["--set", "before=2025-01-01"], ["--date", "2025-01-01"]]
)
def test_point_in_time_query_reconstructs_employees_from_audit_log(
    spark, runs, tmp_path, option
):
    output_dir = str(tmp_path / "found")
    command = [
        "query",
        runs[2].location,
        "audit_point_in_time",
        *option,
        "--output",
        output_dir,
    ]
    assert main(command) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == collect_sorted_rows(
        runs[1].read(EMPLOYEES)
    )
