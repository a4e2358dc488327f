"""Test audit job and quality check outputs, and the formatting of logged values. The malformed JSON is synthetic."""

import json
from datetime import datetime

from hourledger.audit import replay, staff_lists, trail
from hourledger.audit.equivalent_sql import EMPLOYEE_CHANGES
from hourledger.quality import mart, stored
from hourledger.schemas import AUDIT_LOG, EMPLOYEES
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from tests.building import day, create_df, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_field_changes_preserve_number_format_and_skip_json_with_trailing_data(spark):
    values = [
        ("0.0001", "12345678.5"),
        ("0.10000000000000000001", "0.10000000000000000002"),
        ("1.0", "1.00"),
    ]
    values += [('[1.50,{"a":-2E+3}]', "null"), ('"x\\" 1.50,"', "-0"), ("7", '"7"')]
    template = '{{"NEW": {{"v": {1}}}, "OLD": {{"v": {0}}}}}'
    payloads = [template.format(*pair) for pair in values]
    payloads += [
        template.format(1, 2) + suffix
        for suffix in ("] junk", "} junk", ', "x": 1', ",{}", " 5")
    ]
    log_df = create_df(
        spark,
        AUDIT_LOG,
        [
            (n, "UPDATE", "t", datetime(2025, 1, 1), text)
            for n, text in enumerate(payloads)
        ],
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            replay.extract_field_changes(log_df), "audit_id", "old_value", "new_value"
        )
    ]
    assert actual == [*values[:3], (values[3][0], None), ('x" 1.50,', "-0")]


def test_employee_load_audit_entries_are_published_and_replayable(
    spark, awkward_dir, tmp_path
):
    result_df = trail.audit_employee_changes(
        spark, awkward_dir, warehouse_dir=str(tmp_path)
    )
    row_count = assert_matches_sql(
        result_df.drop("emp_id", "row_data"), EMPLOYEE_CHANGES, awkward_dir
    )
    warehouse = Store(spark, str(tmp_path))
    new_entries_df = warehouse.read(AUDIT_LOG).join(
        FolderSource(spark, awkward_dir).read(AUDIT_LOG), "audit_id", "left_anti"
    )
    assert (
        collect_sorted_rows(new_entries_df, "row_data")
        == collect_sorted_rows(result_df, "row_data")
        and len(set(collect_sorted_rows(result_df, "emp_id"))) == row_count
    )
    changed_df = warehouse.read(EMPLOYEES).join(result_df, "emp_id", "left_semi")
    assert collect_sorted_rows(
        replay.replay_audit_log(new_entries_df, EMPLOYEES)
    ) == collect_sorted_rows(changed_df)


def test_snapshot_diff_is_written_as_audit_entries(spark, tmp_path):
    first_date = day("2025-01-01")
    second_date = day("2025-02-01")
    snapshots = [
        (1, first_date, "1", "Ann", "clerk", first_date),
        (2, second_date, "1", "Ann", "lead", first_date),
    ]
    diff_df = staff_lists.staff_snapshot_diff(
        spark, write_tables(tmp_path, staff_snapshots=snapshots), f"{tmp_path}/out"
    )
    written_df = Store(spark, f"{tmp_path}/out").read(staff_lists.LIST_CHANGES)
    assert collect_sorted_rows(written_df, "action_name") == collect_sorted_rows(
        diff_df, "action_name"
    )
    row_images = json.loads(
        written_df.filter("action_name = 'UPDATE'").first().row_data
    )
    assert (row_images["OLD"]["position_name"], row_images["NEW"]["position_name"]) == (
        "clerk",
        "lead",
    )


def test_duplicate_keys_and_mart_violations_are_written_with_their_values(
    spark, tmp_path
):
    invalid_tables = {
        "dm_topics": [(1, "T"), (2, "T")],
        "stored_mart_history": [(9, "1", "Ann", "lead", "T", 2024, 13, 1.0)],
    }
    data_dir = write_tables(tmp_path, **invalid_tables)
    output_dir = f"{tmp_path}/out"
    stored.check_unique_keys(spark, data_dir, output_dir)
    mart.validate_mart(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read(stored.DUPLICATE_KEYS)) == [
        ("dm_topics", '{"topic_name":"T"}', 2)
    ]
    assert collect_sorted_rows(store.read(mart.MART_VIOLATIONS)) == [
        ("history", 9, "work_month", "range")
    ]
