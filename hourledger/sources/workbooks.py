"""Parse xlsx and ods input workbooks into typed rows.

Each input file is a row with ``file_id``, ``folder``, ``file_name``, ``modified_at`` and ``file_bytes``. Files are
decoded independently on the executors, so a corrupt file is recorded in the read report without failing the job.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourledger.forms import FORMS, RATE_CARD, STAFF_LIST, TIMESHEET, InputSpec
from hourledger.functions.dates import parse_iso_date, wall_clock
from hourledger.functions.values import number_to_text
from hourledger.operators.joins import lookup_join
from hourledger.operators.keyed import latest_per_key, union_all
from hourledger.schemas import Table
from hourledger.session import materialize
from hourledger.sources import sheet_cells
from hourledger.sources.files import qualify_path
from hourledger.sources.sheet_cells import DAYS_1900, DAYS_1904, ISO_DATE, NUMBER, TEXT

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sheet_cells)

# File naming conventions for the three input types in a drop folder.
TIMESHEET_PREFIX = "headsectors_info"
STAFF_LIST_FILE = "employees.xlsx"
RATE_CARD_FILE = "standard.xlsx"

UNREADABLE_FILES = Table("quarantine", "unreadable_files")

# Recursive lookup is the only way to disable partition discovery for subfolders such as "year=2024".
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": "true",
}
_FILE_COLUMNS = ("file_id", "folder", "file_name", "modified_at", "kind")
_RECORDS = (
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, kind string, "
    "status string, data_rows bigint, message string, "
    "first_row int, copies int, cells array<struct<kind: string, value: string>>"
)
_RECORDS_PER_BATCH = 10_000
# Chunk size for expanding a run-length encoded row with a very large repeat count.
_LINES_PER_STEP = 1 << 16


def list_drop_folders(spark: SparkSession, *patterns: str) -> DataFrame:
    """Return the files directly under the given folder paths or globs. Files in subfolders are not read."""
    files = union_all(_read_binary_files(spark, pattern) for pattern in patterns)
    return files if len(patterns) == 1 else files.dropDuplicates(["file_id"])


def _read_binary_files(spark: SparkSession, pattern: str) -> DataFrame:
    all_files = spark.read.load(pattern, **_BINARY_FILE_OPTIONS)
    nonempty_files = _filter_direct_children(
        pattern, all_files.withColumn("path", col("_metadata.file_path"))
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so they are reported as unreadable.
    listed_paths = spark.createDataFrame(
        pa.table({"path": pa.array(all_files.inputFiles(), pa.string())})
    )
    empty_files = _filter_direct_children(pattern, listed_paths).join(
        nonempty_files, "path", "left_anti"
    )
    return _to_file_records(
        nonempty_files.unionByName(empty_files, allowMissingColumns=True)
    )


def watch_drop_folders(spark: SparkSession, pattern: str) -> DataFrame:
    """Streaming version of ``list_drop_folders``.

    Each path is processed once, so move files in only after they are fully written. Zero-byte files are skipped.
    """
    all_files = spark.readStream.load(pattern, **_BINARY_FILE_OPTIONS)
    return _to_file_records(
        _filter_direct_children(
            pattern, all_files.withColumn("path", col("_metadata.file_path"))
        )
    )


def _filter_direct_children(pattern: str, files: DataFrame) -> DataFrame:
    def normalize_uri(path: Column) -> Column:
        return regexp_replace(path, "^([^:/]+):///", "$1:/")

    folder = normalize_uri(lit(qualify_path(files.sparkSession, pattern)))
    is_direct_child = size(split("path", "/")) == size(split(folder, "/")) + 1
    return files.withColumn("path", normalize_uri(col("path"))).filter(is_direct_child)


def _to_file_records(binary_files: DataFrame) -> DataFrame:
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    return binary_files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        regexp_replace(path, "/[^/]*$", "").alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        coalesce("content", lit(b"")).alias("file_bytes"),
    )


def file_kind() -> Column:
    """Infer the input type from the file name. Lock files, notes and other unrecognized files are ``other``."""
    name = col("file_name")
    return (
        when(name.startswith(TIMESHEET_PREFIX), TIMESHEET.kind)
        .when(name == STAFF_LIST_FILE, STAFF_LIST.kind)
        .when(name == RATE_CARD_FILE, RATE_CARD.kind)
        .otherwise("other")
    )


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks: one ``status`` record per file and one ``cells`` record per run of identical rows."""

    records: DataFrame

    @classmethod
    def decode(
        cls, files: DataFrame, specs: Sequence[InputSpec] = FORMS
    ) -> "Workbooks":
        """Decode the files matching ``specs`` and materialize the result so each file is parsed only once."""
        return cls(materialize(_decode(files, specs, keep_lines=True)))

    def report(self) -> DataFrame:
        """Return one row per file, with a ``status`` of ok, empty, missing_header or unreadable."""
        files = self.records.filter(col("status").isNotNull())
        return files.select(*_FILE_COLUMNS, "status", "data_rows", "message")

    def failures(self) -> DataFrame:
        return self.report().filter(col("data_rows").isNull()).drop("data_rows")

    def lines(self, spec: InputSpec) -> DataFrame:
        """Return typed rows from all readable files matching ``spec``. Cells that fail conversion become null."""
        typed_columns = [
            _CONVERSIONS[spec.table.types[column]](col("cells")[index]).alias(column)
            for index, column in enumerate(spec.headers)
        ]
        runs = self.records.filter((col("kind") == spec.kind) & col("status").isNull())
        chunks = runs.withColumn(
            "done", explode(sequence(lit(0), col("copies") - 1, lit(_LINES_PER_STEP)))
        )
        start = col("first_row") + col("done")
        count = least(expr("copies - done"), lit(_LINES_PER_STEP))
        source_row = explode(sequence(start, start + (count - 1))).alias("source_row")
        return chunks.select(
            "file_id", source_row, "folder", "file_name", *typed_columns
        )

    def saved_before(self, cutoff: datetime) -> "Workbooks":
        """Return only the file versions modified before ``cutoff``."""
        return Workbooks(self.records.filter(col("modified_at") < wall_clock(cutoff)))

    def latest_lines(self, spec: InputSpec) -> DataFrame:
        """Return the rows of each file's latest version. If that version is unreadable, the file yields no rows."""
        files = self.report().filter(col("kind") == spec.kind)
        latest_files = latest_per_key(
            files, ["folder", "file_name"], ["modified_at", "file_id"]
        )
        return lookup_join(
            self.lines(spec), latest_files.select("file_id"), ["file_id"]
        )

    def newest_files(self, spec: InputSpec) -> DataFrame:
        """Return the latest readable file matching ``spec`` in each folder, even if it contains only headers."""
        readable_files = self.report().filter(
            (col("kind") == spec.kind) & col("data_rows").isNotNull()
        )
        return latest_per_key(
            readable_files, ["folder"], ["modified_at", "file_id"]
        ).select("folder", "file_id")

    def current_lines(self, spec: InputSpec) -> DataFrame:
        """Return the rows of ``newest_files``. Each file is a full snapshot that supersedes earlier ones."""
        return lookup_join(
            self.lines(spec), self.newest_files(spec), ["folder", "file_id"]
        )


def build_read_report(files: DataFrame) -> DataFrame:
    """Report the read status of every file, marking unrecognized files as ``ignored``."""
    ignored = files.withColumn("kind", file_kind()).filter(col("kind") == "other")
    return (
        Workbooks(_decode(files, FORMS, keep_lines=False))
        .report()
        .unionByName(
            ignored.select(*_FILE_COLUMNS, lit("ignored").alias("status")),
            allowMissingColumns=True,
        )
    )


def _decode(
    files: DataFrame, specs: Sequence[InputSpec], keep_lines: bool
) -> DataFrame:
    headers_by_kind = {spec.kind: list(spec.headers.values()) for spec in specs}
    schema = StructType.fromDDL(_RECORDS)
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> list[dict]:
        try:
            runs = sheet_cells.read_form(
                file.pop("file_bytes"), headers_by_kind[file["kind"]]
            )
        except sheet_cells.MissingHeader as error:
            return [{**file, "status": "missing_header", "message": str(error)}]
        except MemoryError:
            raise
        except (
            Exception
        ) as error:  # Corrupt input can raise many exception types in the zip, zlib and XML layers.
            return [
                {
                    **file,
                    "status": "unreadable",
                    "message": f"{type(error).__name__}: {error}",
                }
            ]
        status_record = {
            **file,
            "status": "ok" if runs else "empty",
            "data_rows": sum(run[1] for run in runs),
        }
        if not keep_lines:
            return [status_record]
        return [
            status_record,
            *(
                {**file, "first_row": row, "copies": n, "cells": cells}
                for row, n, cells in runs
            ),
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for file in batch.to_pylist():
                records += decode_file(file)
                if len(records) >= _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    matched_files = files.withColumn("kind", file_kind()).filter(
        col("kind").isin(*headers_by_kind)
    )
    return _repartition_for_decoding(
        matched_files.select(*_FILE_COLUMNS, "file_bytes")
    ).mapInArrow(decode_batches, schema)


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Repartition inputs with few splits, since decoding costs far more per byte than Spark assumes."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(parallelism, "file_id")
        if files.rdd.getNumPartitions() <= parallelism
        else files
    )


def _as_text(cell: Column) -> Column:
    kind, value = cell["kind"], cell["value"]
    return when(kind == TEXT, value).when(
        kind == NUMBER, number_to_text(value.try_cast("double"))
    )


def _as_amount(cell: Column) -> Column:
    kind, value = cell["kind"], cell["value"]
    is_decimal_text = (kind == TEXT) & value.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)\z")
    return when((kind == NUMBER) | is_decimal_text, value.try_cast("double"))


def _as_date(cell: Column) -> Column:
    kind, value = cell["kind"], cell["value"]
    serial = floor(value.try_cast("double")).try_cast("int")

    def serial_to_date(epoch: date, min_serial: int) -> Column:
        return when(
            serial.between(min_serial, (date.max - epoch).days),
            date_add(lit(epoch), serial),
        )

    # Excel's 1900 date system assigns serial 60 to the nonexistent date 1900-02-29.
    return (
        when(kind == TEXT, parse_iso_date(value))
        .when(kind == ISO_DATE, parse_iso_date(substring_index(value, "T", 1)))
        .when(kind == DAYS_1904, serial_to_date(date(1904, 1, 1), 0))
        .when(
            (kind == DAYS_1900) & (serial < 60), serial_to_date(date(1899, 12, 31), 1)
        )
        .when(kind == DAYS_1900, serial_to_date(date(1899, 12, 30), 61))
    )


_CONVERSIONS = {"string": _as_text, "double": _as_amount, "date": _as_date}
