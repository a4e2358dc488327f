"""Read tables from a folder that stores each one as ``<name>.parquet``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hourledger.schemas import Table

# Source types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int", "smallint"),
    "int": ("smallint",),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaMismatch(ValueError):
    """A declared column is missing from a file or has an incompatible type."""


class TableSource(Protocol):
    """A source of tables for reports and checks, such as a folder of tables or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


Tables = str | TableSource  # query input: a table source or its location


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select and cast the declared columns of ``table`` in schema order, followed by ``extra_cols``."""
    if table.ddl is None:
        return df
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.types.items()),
        *extra_cols,
    )


@dataclass(frozen=True)
class FolderSource:
    spark: SparkSession
    location: str

    def path_of(self, table: Table) -> str:
        return f"{self.location}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. No file is opened until a job needs it."""
        return self.spark.read.schema(table.ddl).parquet(self.path_of(table))

    def read_checked(self, table: Table) -> DataFrame:
        """Read the table and validate its schema.

        Raises ``SchemaMismatch`` for an incompatible type or a missing column, which ``read`` would fill with nulls.
        """
        df = self.spark.read.parquet(self.path_of(table))
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in table.types.items()
            if actual_types.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.path_of(table)}: {'; '.join(mismatches)}")
        return conform_to_schema(df, table)
