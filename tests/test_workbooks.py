"""Tests for reading forms from spreadsheet files. All test files, including the corrupt ones, are synthetic."""

from collections import Counter
from datetime import datetime
from xml.etree.ElementTree import fromstring

import pytest

from hourledger.cli import main
from hourledger.forms import RATE_CARD, STAFF_LIST, TIMESHEET
from hourledger.plans import branches, ingesting
from hourledger.plans.staging import get_quarantine_table
from hourledger.schemas import WORK_LOG, WORKBOOKS
from hourledger.sources import sheet_cells
from hourledger.sources.folder import FolderSource
from hourledger.sources.store import Store
from hourledger.sources.workbooks import (
    UNREADABLE_FILES,
    Workbooks,
    list_drop_folders,
    build_read_report,
)
from tests.building import (
    day,
    create_df,
    ods,
    prepend_headers,
    write_tables,
    xlsx,
    create_zip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

WORK_DATE = day("2025-03-03")
TIMESHEET_ROW = ("1", "Ann", WORK_DATE, 2.0, 1.5, "T1", "1.1", "draft")


def make_workbook_rows(*files: tuple[str, str, bytes]) -> list[tuple]:
    """Build workbooks table rows from (folder, name, content) tuples, with modification times on consecutive days."""
    return [
        (n, folder, name, datetime(2025, 6, n), content)
        for n, (folder, name, content) in enumerate(files, 1)
    ]


def decode_workbook_rows(spark, form, file_name, *contents: bytes) -> list[tuple]:
    files_df = create_df(
        spark,
        WORKBOOKS,
        make_workbook_rows(*(("a", file_name, content) for content in contents)),
    )
    decoded_df = Workbooks.decode(files_df).lines(form).orderBy("file_id", "source_row")
    return list(map(tuple, decoded_df.select("source_row", *form.headers).collect()))


@pytest.mark.parametrize("write", [xlsx, ods])
def test_sample_work_log_round_trips_through_workbook(spark, samples, write):
    work_log_df = TIMESHEET.valid(
        FolderSource(spark, str(samples / "sf0.001")).read(WORK_LOG)
    )
    rows = list(map(tuple, work_log_df.select(*TIMESHEET.headers).collect()))
    actual = decode_workbook_rows(
        spark, TIMESHEET, "headsectors_info_1", write(prepend_headers(TIMESHEET, rows))
    )
    assert actual == [(row_number, *row) for row_number, row in enumerate(rows, 2)]


def test_plain_text_skips_escape_decoding(monkeypatch):
    unescape_inputs = []
    original_unescape = sheet_cells._unescaped
    monkeypatch.setattr(
        sheet_cells,
        "_unescaped",
        lambda *text_runs: unescape_inputs.extend(text_runs)
        or original_unescape(*text_runs),
    )
    elements = (
        fromstring(f'<si xmlns="sheet"><t>{text}</t></si>')
        for text in ("plain", "", "a_x000D_")
    )
    assert list(map(sheet_cells._xlsx_text, elements)) == ["plain", "", "a\r"]
    assert unescape_inputs == ["a_x000D_"]


def test_xlsx_cells_are_cast_to_column_types(spark):
    shared_strings = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    error_cell, formula_cell = (
        '<c t="e"><f>NA()</f><v>#N/A</v></c>',
        "<c><f>15/2</f><v>7.5</v></c>",
    )
    text_formula_cell = '<c t="str"><f>A1</f><v> x </v></c>'
    rows = [
        (2.0, "2.5", '<c t="s"><v>0</v></c>', "2025-03-03"),
        ("004", "2,5", '<c t="s"><v>1</v></c>', "03.03.2025"),
        (),
        (
            "<c><v>1.1000000000000001</v></c>",
            formula_cell,
            text_formula_cell,
            '<c s="2"><v>45719.75</v></c>',
        ),
        ("1.10", '<c s="3"><v>3</v></c>', 1e21, 45719),
        (WORK_DATE, WORK_DATE, '<c t="b"><v>1</v></c>', "2025-02-30"),
        (error_cell, "1e3", error_cell, '<c s="1"><v>60</v></c>'),
        ("", None, None, None, "only beside the form"),
        ('<c r="D10" s="1"><v>59</v></c>',),
        (None, "-3", "NaN", '<c s="1"><v>1e30</v></c>'),
    ]
    assert decode_workbook_rows(
        spark,
        RATE_CARD,
        "standard.xlsx",
        xlsx(prepend_headers(RATE_CARD, rows), shared_strings),
    ) == [
        (2, "2", 2.5, "plain", WORK_DATE),
        (3, "004", None, "rich\r", None),
        (5, "1.1", 7.5, " x ", WORK_DATE),
        (6, "1.10", 3.0, "1" + "0" * 21, None),
        (7, None, None, None, None),
        (8, None, None, None, None),
        (10, None, None, None, day("1900-02-28")),
        (11, None, -3.0, "NaN", None),
    ]


def test_escapes_are_decoded_in_all_text_cell_types(spark):
    escaped_text = "a_x2028__xD83D__xde00__x000D__x005F_x0041_"
    expected_text = "a\u2028😀\r_x0041_"
    rows = [
        (escaped_text,),
        ('<c t="s"><v>0</v></c>',),
        (f'<c t="str"><f>A1</f><v>{escaped_text}</v></c>',),
        ("_xD83D_",),
    ]
    content = xlsx(prepend_headers(RATE_CARD, rows), f"<si><t>{escaped_text}</t></si>")
    assert [
        row[1]
        for row in decode_workbook_rows(spark, RATE_CARD, "standard.xlsx", content)
    ] == [expected_text] * 3 + ["\ufffd"]


def test_ods_supports_large_cell_offsets_and_repeat_counts(spark):
    padding_cells = '<table:table-cell table:number-columns-repeated="900000000" office:value-type="float" office:value="1"/>'
    rows = [(padding_cells, *RATE_CARD.headers.values()), (), (padding_cells, "far")]
    actual = decode_workbook_rows(
        spark,
        RATE_CARD,
        "standard.xlsx",
        ods(rows, repeats={1: 2**31 - 70_002, 2: 70_000}),
    )
    assert actual == [
        (row_number, "far", None, None, None)
        for row_number in range(2**31 - 70_000, 2**31)
    ]


def test_dates_use_workbook_date_system(spark):
    rows = prepend_headers(RATE_CARD, [("0", 1, "hourly", '<c s="1"><v>44257</v></c>')])
    actual = decode_workbook_rows(
        spark, RATE_CARD, "standard.xlsx", xlsx(rows), xlsx(rows, date1904=True)
    )
    assert [row[-1] for row in actual] == [day("2021-03-02"), WORK_DATE]


def test_ods_repeats_are_expanded_and_empty_rows_skipped(spark):
    repeated_cell = '<table:table-cell table:number-columns-repeated="2" office:value-type="float" office:value="5"/>'
    whitespace_cell = (
        '<table:table-cell office:value-type="string"><office:annotation><text:p>remark</text:p></office:annotation>'
        '<text:p>a<text:s text:c="2"/><text:span>b</text:span><text:tab/>c</text:p>'
        "<text:p>d</text:p></table:table-cell>"
    )
    rows = prepend_headers(
        RATE_CARD, [(repeated_cell, whitespace_cell, WORK_DATE), (), ("last",), ()]
    )
    assert decode_workbook_rows(
        spark,
        RATE_CARD,
        "standard.xlsx",
        ods(rows, repeats={1: 2, 2: 500_000, 4: 500_000}),
    ) == [
        (2, "5", 5.0, "a  b\tc\nd", WORK_DATE),
        (3, "5", 5.0, "a  b\tc\nd", WORK_DATE),
        (500_004, "last", None, None, None),
    ]


def test_columns_resolve_to_leftmost_matching_header(spark):
    number_header, name_header, position_header, date_header = (
        STAFF_LIST.headers.values()
    )
    rows = [
        (
            date_header,
            "extra",
            name_header,
            name_header,
            position_header,
            number_header,
        ),
        (WORK_DATE, "x", "Ann", "Bo", "lead", 7),
    ]
    assert (
        decode_workbook_rows(spark, STAFF_LIST, "employees.xlsx", xlsx(rows), ods(rows))
        == [(2, "7", "Ann", "lead", WORK_DATE)] * 2
    )


def test_ingestion_reports_status_of_every_file(spark, tmp_path):
    valid_workbook = xlsx(
        prepend_headers(TIMESHEET, [TIMESHEET_ROW, (), TIMESHEET_ROW])
    )
    expected_by_file = {
        ("headsectors_info_1.bak", valid_workbook): ("work_log", "ok", 2),
        (
            "headsectors_info_2.xlsx",
            ods(prepend_headers(TIMESHEET, [TIMESHEET_ROW]), {1: 3}),
        ): ("work_log", "ok", 3),
        ("employees.xlsx", xlsx(prepend_headers(STAFF_LIST))): ("staff", "empty", 0),
        ("standard.xlsx", valid_workbook): ("rates", "missing_header", None),
        (
            "headsectors_info_3",
            xlsx([(), *prepend_headers(TIMESHEET, [TIMESHEET_ROW])]),
        ): ("work_log", "missing_header", None),
        ("headsectors_info_4", valid_workbook[: len(valid_workbook) // 2]): (
            "work_log",
            "unreadable",
            None,
        ),
        ("headsectors_info_5", valid_workbook.replace(b"draft", b"drift")): (
            "work_log",
            "unreadable",
            None,
        ),
        ("headsectors_info_6", create_zip({"notes.txt": "no workbook"})): (
            "work_log",
            "unreadable",
            None,
        ),
        ("headsectors_info_7", create_zip({"content.xml": "<letter/>"})): (
            "work_log",
            "unreadable",
            None,
        ),
        ("employees.xlsx", b""): ("staff", "unreadable", None),
        ("Headsectors_info_8", valid_workbook): ("other", "ignored", None),
        ("old/headsectors_info_9", valid_workbook): ("other", "ignored", None),
    }
    data_dir = write_tables(
        tmp_path,
        workbooks=make_workbook_rows(*(("a", *file) for file in expected_by_file)),
    )
    report = (
        ingesting.workbook_read_report(spark, data_dir).orderBy("file_id").collect()
    )
    assert [(row.kind, row.status, row.data_rows) for row in report] == list(
        expected_by_file.values()
    )
    assert all(
        bool(row.message) == (row.status in ("unreadable", "missing_header"))
        for row in report
    )

    output_dir = str(tmp_path / "output")
    for _ in range(2):
        ingesting.ingest_work_log_workbooks(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    raw_rows = collect_sorted_rows(
        store.read(ingesting.raw_table(TIMESHEET)), "file_id", "source_row"
    )
    assert raw_rows == [(1, 2), (1, 4), (2, 2), (2, 3), (2, 4)]
    assert store.read(UNREADABLE_FILES).count() == 5
    ingesting.ingest_staff_workbooks(spark, data_dir, output_dir)
    assert (
        collect_sorted_rows(store.reopen().read(UNREADABLE_FILES), "kind")
        == [("staff",)] + [("work_log",)] * 5
    )


def test_drop_folder_scan_skips_subfolders_and_includes_empty_files(spark, tmp_path):
    valid_workbook = xlsx(prepend_headers(TIMESHEET, [TIMESHEET_ROW]))
    contents = {
        "филиал 1/headsectors_info_1 (копия)+50%.xlsx": valid_workbook,
        "филиал 1/employees.xlsx": b"",
        "филиал 1/old/headsectors_info_2.xlsx": valid_workbook,
        "филиал 1/year=2024/headsectors_info_3.xlsx": valid_workbook,
        "филиал 2/headsectors_info_4.xlsx": valid_workbook,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    def collect_report(pattern: str) -> list[tuple]:
        rows = build_read_report(
            list_drop_folders(spark, f"{tmp_path}/{pattern}")
        ).collect()
        return sorted(
            (row.folder.rpartition("/")[2], row.file_name, row.status) for row in rows
        )

    expected_first_branch = [
        ("филиал 1", "employees.xlsx", "unreadable"),
        ("филиал 1", "headsectors_info_1 (копия)+50%.xlsx", "ok"),
    ]
    assert collect_report("филиал 1") == expected_first_branch
    assert collect_report("филиал *") == [
        *expected_first_branch,
        ("филиал 2", "headsectors_info_4.xlsx", "ok"),
    ]
    timesheet_df = ingesting.ingest_timesheet_folders(
        spark, f"{tmp_path}/филиал 1/", str(tmp_path / "output")
    )
    assert collect_sorted_rows(timesheet_df, *TIMESHEET.headers) == [TIMESHEET_ROW]


def test_staff_list_is_overwritten_only_by_readable_file(spark, tmp_path):
    def make_staff_file(folder: str, *names: str) -> tuple:
        return (
            folder,
            "employees.xlsx",
            xlsx(
                prepend_headers(
                    STAFF_LIST, [("1", name, "lead", WORK_DATE) for name in names]
                )
            ),
        )

    def ingest(run_name: str, *files: tuple) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / run_name, workbooks=make_workbook_rows(*files)
        )
        staff_df = ingesting.ingest_staff_workbooks(
            spark, data_dir, str(tmp_path / "output")
        )
        return collect_sorted_rows(staff_df, "folder", "employee_name")

    corrupt_file = ("a", "employees.xlsx", b"plain text")
    first_run_rows = ingest(
        "first",
        make_staff_file("a", "Old"),
        make_staff_file("a", "Ann"),
        corrupt_file,
        make_staff_file("b", "Bo"),
        make_staff_file("c", "Cy"),
    )
    assert first_run_rows == [("a", "Ann"), ("b", "Bo"), ("c", "Cy")]
    assert ingest(
        "second", corrupt_file, make_staff_file("b"), make_staff_file("c", "Di", "Di")
    ) == [("a", "Ann"), ("c", "Di"), ("c", "Di")]


def test_each_branch_uses_its_own_staff_list_and_rate_card(spark, tmp_path):
    effective_date = day("2025-01-01")
    timesheet_rows = [
        TIMESHEET_ROW,
        TIMESHEET_ROW,
        ("1", "Ann", WORK_DATE, None, 4, None, None, "meeting"),
        ("2", *TIMESHEET_ROW[1:]),
        ("1", None, *TIMESHEET_ROW[2:]),
    ]
    for folder, employee_name, rates in [
        ("a", "Ann", [("1.1", 9), ("1.1", 0.5), ("0", 1)]),
        ("b", "Bo", [(1.1, 2)]),
    ]:
        (tmp_path / "drops" / folder).mkdir(parents=True)
        for file_name, form, rows in [
            ("headsectors_info_1.ods", TIMESHEET, timesheet_rows),
            (
                "employees.xlsx",
                STAFF_LIST,
                [
                    (1, employee_name, "lead", day("2025-04-01")),
                    (1, employee_name, "clerk", effective_date),
                ],
            ),
            (
                "standard.xlsx",
                RATE_CARD,
                [(*rate, "text", effective_date) for rate in rates],
            ),
        ]:
            (tmp_path / "drops" / folder / file_name).write_bytes(
                ods(prepend_headers(form, rows))
            )

    for pattern in ("a", "[b-z]"):
        assert (
            main(
                [
                    "load-branches",
                    str(tmp_path / "output"),
                    "--drops",
                    f"{tmp_path}/drops/{pattern}",
                ]
            )
            == 0
        )
    store = Store(spark, str(tmp_path / "output"))
    assert (
        len(set(collect_sorted_rows(store.read(branches.BRANCH_FACTS), "fact_id"))) == 5
    )
    assert [
        (row[0][-1], *row[1:])
        for row in collect_sorted_rows(store.read(branches.BRANCH_MART))
    ] == [
        ("a", "1", "Ann", "clerk", "T1", 2025, 3, 2.0, 2),
        ("a", "1", "Ann", "clerk", "Вне темы", 2025, 3, 4.0, 1),
        ("b", "1", "Bo", "clerk", "T1", 2025, 3, 8.0, 2),
    ]
    rejected_rows = collect_sorted_rows(
        store.read(branches.BRANCH_REJECTS), "source_row", "outcome"
    )
    assert rejected_rows == [
        (4, "unknown_standard"),
        (5, "unknown_employee"),
        (5, "unknown_employee"),
    ]
    quarantine_df = store.read(
        get_quarantine_table(branches.to_branch_table(TIMESHEET.staged))
    )
    assert (
        collect_sorted_rows(quarantine_df, "file_name", "source_row")
        == [("headsectors_info_1.ods", 6)] * 2
    )


def test_sample_workbook_hours_match_row_by_row_calculation(spark, samples):
    data_dir = str(samples / "sf0.01")
    staff_rows = STAFF_LIST.valid(
        ingesting.ingest_staff_workbooks(spark, data_dir)
    ).collect()
    rate_rows = RATE_CARD.valid(
        ingesting.ingest_rate_workbooks(spark, data_dir)
    ).collect()
    total_hours, entry_counts = Counter(), Counter()

    def get_effective_record(rows, entry, key_column, key):
        matching_rows = [
            row for row in rows if (row.folder, row[key_column]) == (entry.folder, key)
        ]
        candidates = [
            row for row in matching_rows if row.last_update_date <= entry.work_date
        ]
        return max(
            candidates,
            key=lambda row: (row.last_update_date, row.source_row),
            default=None,
        )

    for entry in TIMESHEET.valid(
        ingesting.ingest_work_log_workbooks(spark, data_dir)
    ).collect():
        employee = get_effective_record(
            staff_rows, entry, "service_number", entry.service_number
        )
        rate = get_effective_record(
            rate_rows, entry, "standard_id", entry.standard_point
        )
        if employee and rate:
            employee_key = (
                entry.folder,
                entry.service_number,
                employee.employee_name,
                employee.position_name,
            )
            group_key = (
                *employee_key,
                entry.topic,
                entry.work_date.year,
                entry.work_date.month,
            )
            total_hours[group_key] += (
                entry.amount_sheets * rate.ratio
                if entry.amount_sheets
                else entry.amount_hours
            )
            entry_counts[group_key] += 1
    expected = [
        (*group_key, total_hours[group_key], count)
        for group_key, count in entry_counts.items()
    ]
    assert expected
    assert_same_rows(
        branches.workbooks_to_monthly_hours(spark, data_dir).collect(), expected
    )
