"""Extract the raw cells of an input form from an xlsx or ods file.

This module runs on executors. It imports nothing else from the package, so it can be serialized with the task.
Cells are returned as stored, as (kind, text) pairs; type casting is left to Spark.
"""

import io
import posixpath
import re
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Cell kinds. DAYS_1900 and DAYS_1904 are xlsx serial dates in the 1900 and 1904 date systems.
TEXT = "text"
NUMBER = "number"
ISO_DATE = "iso"
DAYS_1900 = "1900"
DAYS_1904 = "1904"
OTHER = "other"

Cell = tuple[str, str]
CellRun = tuple[range, Cell]  # a column range and the cell repeated across it
Line = tuple[int, int, list[CellRun]]  # first row number, repeat count, non-empty cells

_MAX_INT32 = (1 << 31) - 1
_BUILT_IN_DATE_FORMATS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_OFFICE, _TABLE, _TEXT = (
    f"{{urn:oasis:names:tc:opendocument:xmlns:{name}:1.0}}"
    for name in ("office", "table", "text")
)
_CALC = "{urn:org:documentfoundation:names:experimental:calc:xmlns:calcext:1.0}"
_ODS_SPACING = {f"{_TEXT}s": " ", f"{_TEXT}tab": "\t", f"{_TEXT}line-break": "\n"}


class MissingHeader(ValueError):
    """The file is a workbook, but row 1 of its first sheet lacks a required header."""


def read_form(
    content: bytes, headers: Sequence[str]
) -> list[tuple[int, int, list[Cell | None]]]:
    """Return the data rows that have a value under any of ``headers``, with their cells in ``headers`` order."""
    with ZipFile(io.BytesIO(content)) as archive:
        if corrupt_part := archive.testzip():
            raise ValueError(f"the part {corrupt_part} is damaged")
        is_ods = "content.xml" in archive.namelist()
        rows = [
            row for row in (_ods_lines if is_ods else _xlsx_lines)(archive) if row[2]
        ]
    if any(
        row_number < 1 or row_number + repeat_count - 1 > _MAX_INT32
        for row_number, repeat_count, _ in rows
    ):
        raise ValueError("a line number is not a positive 32-bit integer")
    header_row = next((cells for row_number, _, cells in rows if row_number == 1), [])
    column_by_header = {
        cell: columns.start
        for columns, cell in sorted(header_row, key=lambda run: -run[0].start)
    }
    if missing := [
        header for header in headers if (TEXT, header) not in column_by_header
    ]:
        raise MissingHeader(f"row 1 lacks {', '.join(missing)}")
    selected_columns = [column_by_header[TEXT, header] for header in headers]
    data_rows = []
    for row_number, repeat_count, cells in rows:
        if row_number == 1:
            row_number, repeat_count = 2, repeat_count - 1
        selected_cells = _cells_at(selected_columns, cells)
        if repeat_count > 0 and any(selected_cells):
            data_rows.append((row_number, repeat_count, selected_cells))
    return data_rows


def _cells_at(
    selected_columns: Sequence[int], runs: Sequence[CellRun]
) -> list[Cell | None]:
    """Return the first cell in each of ``selected_columns``, using a single pass over the row."""
    cell_by_column = {}
    for columns, cell in reversed(runs):
        if columns.stop == columns.start + 1:
            cell_by_column[columns.start] = cell
        else:
            cell_by_column.update(
                (column, cell) for column in selected_columns if column in columns
            )
    return [cell_by_column.get(column) for column in selected_columns]


def _xlsx_lines(archive: ZipFile) -> Iterator[Line]:
    workbook_path = _related_parts(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_path))
    parts = _related_parts(archive, workbook_path)
    first_sheet_id = next(
        value
        for name, value in workbook.find("{*}sheets/{*}sheet").items()
        if name.endswith("}id")
    )
    uses_1904_dates = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.findall("{*}workbookPr")
    )
    string_items = (
        fromstring(archive.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_xlsx_text(item) for item in string_items]
    date_styles = (
        _date_styles(fromstring(archive.read(parts["styles"])))
        if "styles" in parts
        else set()
    )

    def read_cell(cell: Element, namespace: str) -> Cell:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v", "")
        if cell_type == "inlineStr":
            return TEXT, "".join(map(_xlsx_text, cell.findall(f"{namespace}is")))
        if cell_type == "s":
            return TEXT, value and shared_strings[int(value)]
        if cell_type == "str":
            return TEXT, _unescaped(value)
        if cell_type == "n" and int(cell.get("s", 0)) in date_styles:
            return DAYS_1904 if uses_1904_dates else DAYS_1900, value
        return {"n": NUMBER, "d": ISO_DATE}.get(cell_type, OTHER), value

    row_number = 0
    for _, row in iterparse(archive.open(parts[first_sheet_id])):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = []
        for cell in row.findall(f"{namespace}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            kind, value = read_cell(cell, namespace)
            if value:
                cells.append((range(column, column + 1), (kind, value)))
        yield row_number, 1, cells
        row.clear()


def _related_parts(archive: ZipFile, owner: str) -> dict[str, str]:
    """Return the paths of the parts that ``owner`` references, keyed by both relationship id and type."""
    folder, name = posixpath.split(owner)
    parts = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = parts[
            posixpath.basename(relationship.get("Type"))
        ] = path
    return parts


def _xlsx_text(item: Element) -> str:
    """Extract the content of a plain or rich text item, excluding phonetic hints."""
    if (
        len(item) == 1
        and not len(child := item[0])
        and child.tag.endswith("}t")
        and "_x" not in (child.text or "")
    ):
        return child.text or ""
    runs = [
        run for part in item if not part.tag.endswith("}rPh") for run in part.iter()
    ]
    return _unescaped(*(run.text or "" for run in runs if run.tag.endswith("}t")))


def _unescaped(*runs: str) -> str:
    """Concatenate text runs, decoding each ``_xHHHH_`` escape as a UTF-16 code unit."""
    text = "".join(
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), run)
        for run in runs
    )
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _date_styles(styles: Element) -> set[int]:
    """Return the indexes of cell styles with a date format. Only the format distinguishes a date from a number."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = (
            "d" in format_code or "y" in format_code
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _ods_lines(archive: ZipFile) -> Iterator[Line]:
    row_number = 1
    sheets_read = 0
    is_spreadsheet = False
    for _, node in iterparse(archive.open("content.xml")):
        is_spreadsheet |= node.tag == f"{_OFFICE}spreadsheet"
        sheets_read += node.tag == f"{_TABLE}table"
        if node.tag != f"{_TABLE}table-row":
            continue
        if not sheets_read:
            repeat_count = int(node.get(f"{_TABLE}number-rows-repeated", 1))
            column = 0
            cells = []
            for cell in node:
                end = column + int(cell.get(f"{_TABLE}number-columns-repeated", 1))
                kind, value = _ods_cell(cell)
                if value:
                    cells.append((range(column, end), (kind, value)))
                column = end
            yield row_number, repeat_count, cells
            row_number += repeat_count
        node.clear()
    if not is_spreadsheet:
        raise ValueError("the document is not a spreadsheet")


def _ods_cell(cell: Element) -> Cell:
    cell_type = cell.get(f"{_CALC}value-type") or cell.get(
        f"{_OFFICE}value-type", "string"
    )
    if cell_type in ("float", "percentage", "currency"):
        return NUMBER, cell.get(f"{_OFFICE}value")
    if cell_type == "date":
        return ISO_DATE, cell.get(f"{_OFFICE}date-value")
    display_text = "\n".join(
        _ods_text(paragraph) for paragraph in cell.findall(f"{_TEXT}p")
    )
    if cell_type == "string":
        return TEXT, cell.get(f"{_OFFICE}string-value", display_text)
    return OTHER, display_text or cell_type


def _ods_text(node: Element) -> str:
    """Extract a paragraph's text, expanding the elements that encode tabs, line breaks and repeated spaces."""
    if whitespace := _ODS_SPACING.get(node.tag):
        return whitespace * int(node.get(f"{_TEXT}c", 1))
    return (node.text or "") + "".join(
        _ods_text(child) + (child.tail or "") for child in node
    )
