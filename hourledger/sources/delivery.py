"""Inputs for one run of the daily load: timesheet rows and the latest staff list and rate card snapshots."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from hourledger.forms import FORMS, RATE_CARD, STAFF_LIST, TIMESHEET, InputSpec
from hourledger.operators.keyed import assign_ids
from hourledger.operators.ordering import id_slice
from hourledger.schemas import Table
from hourledger.session import materialize, run_concurrently
from hourledger.sources.folder import FolderSource, conform_to_schema
from hourledger.sources.workbooks import Workbooks


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``snapshot_date``."""
    return snapshots.filter(
        col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar()
    )


def get_snapshot_as_of(snapshots: DataFrame, run_date: date) -> DataFrame | None:
    """Return the latest snapshot dated on or before ``run_date``, or None if there is none."""
    latest_date = (
        snapshots.filter(col("snapshot_date") <= run_date)
        .agg(F.max("snapshot_date"))
        .first()[0]
    )
    return (
        None
        if latest_date is None
        else snapshots.filter(col("snapshot_date") == latest_date)
    )


@dataclass(frozen=True)
class Delivery:
    """A batch of raw timesheet, staff list and rate card rows.

    A snapshot that is None was not delivered and changes nothing, whereas an empty one means no records remain.
    If ``staged_until`` is set, staging holds exactly the ``work_log`` rows received on or before that date.
    """

    work_log: DataFrame
    staff: DataFrame | None
    rates: DataFrame | None
    unreadable_files: DataFrame | None = None
    staged_until: date | None = None

    def by_form(self) -> dict[InputSpec, DataFrame]:
        inputs = {
            TIMESHEET: self.work_log,
            STAFF_LIST: self.staff,
            RATE_CARD: self.rates,
        }
        return {spec: df for spec, df in inputs.items() if df is not None}

    def read(self, table: Table) -> DataFrame:
        """Return a raw input table, so that checks can run on a delivery before it is loaded."""
        inputs = {spec.table: df for spec, df in self.by_form().items()}
        if table not in inputs:
            return self.work_log.sparkSession.createDataFrame([], table.ddl)
        return conform_to_schema(inputs[table], table)

    @classmethod
    def from_tables(cls, source: FolderSource, run_date: date) -> "Delivery":
        """Build a delivery from the three raw tables: the full work log and the snapshots as of ``run_date``."""

        def read_input(spec: InputSpec) -> DataFrame | None:
            df = source.read_checked(spec.table)
            return df if spec is TIMESHEET else get_snapshot_as_of(df, run_date)

        return cls(
            *run_concurrently(
                source.spark, *(partial(read_input, spec) for spec in FORMS)
            )
        )

    @classmethod
    def from_workbooks(
        cls,
        workbooks: Workbooks,
        run_date: date,
        read_snapshot: Callable[[InputSpec], DataFrame] | None = None,
    ) -> "Delivery":
        """Build a delivery from one or more drop folders, combining their snapshots into company-wide ones.

        ``read_snapshot`` returns the snapshot rows of all folders; by default, those of the latest readable files.
        A snapshot counts as not delivered if no folder has a readable file for it. Its rows are ordered by file
        and source row.
        """

        def read_input(spec: InputSpec) -> DataFrame | None:
            if spec is TIMESHEET:
                df = assign_ids(
                    workbooks.latest_lines(spec), "log_id", 0, ["file_id", "source_row"]
                )
                metadata_cols = {
                    "source_file": concat_ws("/", "folder", "file_name"),
                    "received_on": lit(run_date),
                }
                return materialize(
                    conform_to_schema(df.withColumns(metadata_cols), spec.table)
                )
            if workbooks.newest_files(spec).isEmpty():
                return None
            key_cols = list(spec.headers)[:1]
            position_cols = ["file_id", "source_row"]
            df = (read_snapshot or workbooks.current_lines)(spec).withColumn(
                "snapshot_date", lit(run_date)
            )
            df = assign_ids(
                df,
                spec.table.id_column,
                0,
                key_cols,
                ["file_id", id_slice("source_row")],
                position_cols,
            )
            return materialize(
                conform_to_schema(df, spec.table, "folder", *position_cols)
            )

        spark = workbooks.records.sparkSession
        return cls(
            *run_concurrently(spark, *(partial(read_input, spec) for spec in FORMS)),
            workbooks.failures()
        )
