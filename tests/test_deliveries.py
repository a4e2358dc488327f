"""Test the jobs that process successive workbook deliveries against a row-by-row reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from types import SimpleNamespace

import pytest

from hourledger.defaults import RUN_DATE
from hourledger.forms import ENTRY, FORMS, HOURLY_POINT, NO_TOPIC
from hourledger.functions.dates import retention_cutoff
from hourledger.plans import equivalent_sql
from hourledger.plans.branches import DELIVERY_TIMES, refresh_branches
from hourledger.plans.refresh import refresh_from_workbooks
from hourledger.quality.edits import lost_timesheet_edits
from hourledger.schemas import DROP_FILES, WORKBOOKS
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.workbooks import UNREADABLE_FILES, Workbooks
from tests.comparing import assert_same_rows, run_sql

# Business key and required attributes for each kind of snapshot.
SNAPSHOT_COLUMNS = {
    "staff": ("service_number", "employee_name", "position_name"),
    "rates": ("standard_id", "ratio"),
}


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def decode_files(spark, data_dir, table) -> list[SimpleNamespace]:
    """Return the workbooks ordered by modification time, each with its rows in ``lines`` (None if unreadable)."""
    workbooks, rows_by_file = Workbooks.decode(
        FolderSource(spark, data_dir).read(table)
    ), defaultdict(list)
    for form in FORMS:
        form_df = workbooks.lines(form)
        for row in (
            form_df.withColumn("is_valid", form.is_valid(form_df))
            .orderBy("source_row")
            .collect()
        ):
            rows_by_file[row.file_id].append(row)
    files = workbooks.report().orderBy("modified_at", "file_id").collect()
    rows_by_file |= {file.file_id: None for file in files if file.data_rows is None}
    return [
        SimpleNamespace(**file.asDict(), lines=rows_by_file[file.file_id])
        for file in files
    ]


class InMemoryWarehouse:
    """In-memory reference warehouse. Each SCD Type 2 version is a list: ``[*attributes, active_from, active_to]``."""

    def __init__(self):
        self.versions = {kind: defaultdict(list) for kind in SNAPSHOT_COLUMNS}
        self.list_marks = dict.fromkeys(SNAPSHOT_COLUMNS, date.min)
        self.work_marks = {}

    def run(self, files: list[SimpleNamespace], run_date: date) -> list[tuple]:
        """Run an incremental load and return the mart grouping key and hours of each new fact."""
        for kind in SNAPSHOT_COLUMNS:
            if snapshots := {
                file.folder: file
                for file in files
                if file.kind == kind and file.lines is not None
            }:
                self.merge(
                    kind,
                    [row for file in snapshots.values() for row in file.lines],
                    run_date,
                )
        timesheets = {
            (file.folder, file.file_name): file
            for file in files
            if file.kind == "work_log"
        }
        valid_rows = [
            row
            for file in timesheets.values()
            for row in file.lines or ()
            if row.is_valid
        ]
        facts = []
        for row in valid_rows:
            employee = self.in_force("staff", row.service_number, row.work_date)
            rate = self.in_force(
                "rates", fill_missing(row.standard_point, HOURLY_POINT), row.work_date
            )
            if (
                employee
                and rate
                and row.work_date > self.work_marks.get(row.service_number, date.min)
            ):
                group = (
                    row.service_number,
                    *employee,
                    fill_missing(row.topic, NO_TOPIC),
                    *row.work_date.timetuple()[:2],
                )
                facts.append(
                    (
                        group,
                        (
                            row.amount_sheets * rate[0]
                            if row.amount_sheets
                            else row.amount_hours or 0.0
                        ),
                    )
                )
        for row in valid_rows if facts else ():
            service_number = row.service_number
            self.work_marks[service_number] = max(
                self.work_marks.get(service_number, date.min), row.work_date
            )
        return facts

    def merge(self, kind: str, rows: list, run_date: date) -> None:
        (key_col, *attribute_cols), versions = (
            SNAPSHOT_COLUMNS[kind],
            self.versions[kind],
        )
        for deleted_key in versions.keys() - {row[key_col] for row in rows}:
            close(versions[deleted_key], run_date)
        changes = [
            row
            for row in rows
            if row.is_valid and row.last_update_date > self.list_marks[kind]
        ]
        for row in sorted(
            changes, key=lambda row: (row.last_update_date, row.file_id, row.source_row)
        ):
            close(versions[row[key_col]], row.last_update_date)
            versions[row[key_col]].append(
                [
                    *(row[column] for column in attribute_cols),
                    row.last_update_date,
                    None,
                ]
            )
            self.list_marks[kind] = row.last_update_date

    def in_force(self, kind: str, key: str, as_of: date) -> list | None:
        candidates = [
            version for version in self.versions[kind][key] if version[-2] <= as_of
        ]
        return (
            sorted(candidates, key=lambda version: version[-2])[-1][:-2]
            if candidates
            else None
        )

    def sizes(self) -> list[int]:
        end_dates = [
            [version[-1] for history in versions.values() for version in history]
            for versions in self.versions.values()
        ]
        return [
            count for dates in end_dates for count in (len(dates), dates.count(None))
        ]


def close(versions: list[list], end_date: date) -> None:
    for version in versions:
        version[-1] = version[-1] or end_date


def fill_missing(text: str | None, default: str) -> str:
    return default if text in (None, "", "NaN") else text


def test_versions_and_watermarks_persist_per_branch_across_runs(spark, data_dir):
    files = decode_files(spark, data_dir, WORKBOOKS)
    expected = []
    for (folder,) in run_sql("SELECT DISTINCT folder FROM workbooks", data_dir):
        warehouse, mart_row_count = InMemoryWarehouse(), 0
        for run_number, cutoff in enumerate(DELIVERY_TIMES, 1):
            delivered = [
                file
                for file in files
                if file.folder == folder and file.modified_at < (cutoff or datetime.max)
            ]
            facts = warehouse.run(delivered, RUN_DATE)
            mart_row_count += len(dict(facts))
            expected.append(
                (
                    run_number,
                    folder,
                    *warehouse.sizes(),
                    len(facts),
                    sum((h for _, h in facts), 0.0),
                    mart_row_count,
                )
            )
    assert {row[0] for row in expected if row[-3]} - {1} and not any(
        row[-3] for row in expected if row[0] == 4
    )
    assert_same_rows(refresh_branches(spark, data_dir).collect(), expected)


def test_all_folders_load_into_existing_warehouse_over_three_deliveries(
    spark, data_dir
):
    files = decode_files(spark, data_dir, DROP_FILES)
    warehouse = InMemoryWarehouse()
    mart = defaultdict(list)
    state = dict(run_sql("SELECT state_key, state_value FROM load_info", data_dir))
    for kind, table, prefix in [
        ("staff", "dm_employees", "employees"),
        ("rates", "dm_standard_points", "standard"),
    ]:
        sql = f"SELECT {', '.join(SNAPSHOT_COLUMNS[kind])}, active_from, active_to FROM (FROM {table} ORDER BY 1)"
        for key, *version in run_sql(sql, data_dir):
            warehouse.versions[kind][key].append(version)
        warehouse.list_marks[kind] = date.fromisoformat(
            json.loads(state[f"{prefix}_last_date"])["last_date"]
        )
    warehouse.work_marks = dict(run_sql(equivalent_sql.WORK_WATERMARKS, data_dir))
    run_dates = sorted({file.modified_at.date() + timedelta(1) for file in files})

    def append_mart_row(tier: str, group: tuple, hours: float) -> None:
        mart[
            (
                "history"
                if date(*group[-2:], 1) < retention_cutoff(run_dates[-1])
                else tier
            ),
            *group,
        ].append(hours)

    for _, *group, hours, tier in run_sql(equivalent_sql.VALID_MART_ROWS, data_dir):
        append_mart_row(tier, group, hours)
    pending_facts = run_sql(equivalent_sql.FACTS_AFTER_CURSOR, data_dir)
    facts = [
        ((*dims, work_date.year, work_date.month), hours)
        for _, *dims, work_date, hours in pending_facts
    ]
    for run_date in run_dates:
        facts += warehouse.run(
            [
                file
                for file in files
                if file.modified_at < datetime.combine(run_date, time.min)
            ],
            run_date,
        )
        hours_by_group = defaultdict(float)
        while facts:
            group, hours = facts.pop()
            hours_by_group[group] += hours
        for group, hours in hours_by_group.items():
            append_mart_row("recent", group, hours)
    employed = {
        key
        for key, versions in warehouse.versions["staff"].items()
        if any(v[-1] is None for v in versions)
    }
    expected = [
        (*group, len(hours), sum(hours), group[1] in employed)
        for group, hours in mart.items()
    ]
    assert_same_rows(refresh_from_workbooks(spark, data_dir).collect(), expected)


def test_detects_edits_behind_watermarks_and_reports_unreadable_files(
    spark, data_dir, tmp_path
):
    timesheets = [
        file
        for file in decode_files(spark, data_dir, DROP_FILES)
        if file.kind == "work_log"
    ]
    versions_by_file, expected = defaultdict(list), []
    for file in timesheets:
        if file.lines is not None:
            entries = (tuple(row[column] for column in ENTRY) for row in file.lines)
            entry_counts = Counter(entry for entry in entries if None not in entry[:2])
            versions_by_file[file.folder, file.file_name].append(
                (file.file_id, entry_counts)
            )
    for file_key, versions in versions_by_file.items():
        for (old_id, old_counts), (new_id, new_counts) in pairwise(versions):
            for entry in (old_counts - new_counts) + (new_counts - old_counts):
                if any(
                    service_number == entry[0] and day >= entry[1]
                    for service_number, day, *_ in old_counts
                ):
                    expected.append(
                        (
                            new_id,
                            old_id,
                            *file_key,
                            *entry,
                            old_counts[entry],
                            new_counts[entry],
                        )
                    )
    assert expected
    assert_same_rows(
        lost_timesheet_edits(spark, data_dir, str(tmp_path)).collect(), expected
    )
    assert Store(spark, str(tmp_path)).read(UNREADABLE_FILES).count() == sum(
        file.lines is None for file in timesheets
    )
