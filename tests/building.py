"""Helpers for building small test tables and workbooks."""

import io
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourledger.forms import InputSpec
from hourledger.schemas import (
    DETAIL_TABLES,
    DROP_FILES,
    RATE_SNAPSHOTS,
    STAFF_SNAPSHOTS,
    STORED_TIERS,
    WORK_LOG,
    WORKBOOKS,
    Table,
)
from tests.comparing import run_sql

ALL_TABLES = (
    WORK_LOG,
    STAFF_SNAPSHOTS,
    RATE_SNAPSHOTS,
    WORKBOOKS,
    DROP_FILES,
    *DETAIL_TABLES,
    *STORED_TIERS.values(),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

day = date.fromisoformat


def create_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    table = schema if isinstance(schema, Table) else Table("test", "rows", schema)
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_tables(output_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write all raw and stored tables as Parquet files. Tables not given in ``rows`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.pop(table.name, ())),
            output_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(output_dir)


def copy_tables_with_overrides(
    data_dir: str, output_dir: Path, sql_overrides: dict[Table, str]
) -> str:
    """Copy all tables to ``output_dir``, replacing those in ``sql_overrides`` with their query results."""
    output_dir.mkdir()
    for table in ALL_TABLES:
        filename = f"{table.name}.parquet"
        if table in sql_overrides:
            pq.write_table(
                create_arrow_table(table, run_sql(sql_overrides[table], data_dir)),
                output_dir / filename,
            )
        else:
            (output_dir / filename).write_bytes(
                (Path(data_dir) / filename).read_bytes()
            )
    return str(output_dir)


def create_zip(entries: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in entries.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def xlsx_cell(value) -> str:
    """Serialize a value as XLSX cell XML. Strings starting with ``<c`` are passed through as raw XML."""
    if value is None:
        return "<c/>"
    if isinstance(value, date):
        return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    if not isinstance(value, str):
        return f"<c><v>{value}</v></c>"
    return (
        value
        if value.startswith("<c")
        else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    )


def xlsx(
    lines: Sequence[Sequence], shared_strings: str = "", date1904: bool = False
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as ``sheet2.xml``.

    Styles 1 and 2 are date formats; style 3 is a number format that resembles one.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    rows = "".join(
        f'<row r="{n}">{"".join(map(xlsx_cell, line))}</row>'
        for n, line in enumerate(lines, 1)
        if line
    )
    return create_zip(
        {
            "_rels/.rels": build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/_rels/workbook.xml.rels": build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{date1904:d}"/>'
            '<sheets><sheet name="form" sheetId="2" r:id="r1"/><sheet name="notes" sheetId="1" r:id="r0"/></sheets>'
            "</workbook>",
            "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
            '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
        }
    )


def ods_cell(value) -> str:
    """Serialize a value as ODS cell XML. Strings starting with ``<table:`` are passed through as raw XML."""
    if value is None:
        return "<table:table-cell/>"
    if isinstance(value, date):
        return (
            f'<table:table-cell office:value-type="date" office:date-value="{value}"/>'
        )
    if not isinstance(value, str):
        return f'<table:table-cell office:value-type="float" office:value="{value}"/>'
    if value.startswith("<table:"):
        return value
    paragraphs = "".join(
        f"<text:p>{escape(paragraph)}</text:p>" for paragraph in value.split("\n")
    )
    return (
        f'<table:table-cell office:value-type="string">{paragraphs}</table:table-cell>'
    )


def ods(lines: Sequence[Sequence], repeats: dict[int, int] | None = None) -> bytes:
    """Build an ODS workbook with two identical sheets. ``repeats`` maps a row index to its repeat count."""
    rows = "".join(
        f'<table:table-row table:number-rows-repeated="{(repeats or {}).get(index, 1)}">'
        f'{"".join(map(ods_cell, line))}<table:table-cell table:number-columns-repeated="16000"/></table:table-row>'
        for index, line in enumerate(lines)
    )
    namespaces = " ".join(
        f'xmlns:{n}="urn:oasis:names:tc:opendocument:xmlns:{n}:1.0"'
        for n in ("office", "table", "text")
    )
    sheets = f"<table:table>{rows}</table:table>" * 2
    body = (
        f"<office:body><office:spreadsheet>{sheets}</office:spreadsheet></office:body>"
    )
    return create_zip(
        {
            "content.xml": f"<office:document-content {namespaces}>{body}</office:document-content>"
        }
    )


def prepend_headers(spec: InputSpec, lines: Iterable[Sequence] = ()) -> list[Sequence]:
    return [list(spec.headers.values()), *lines]
