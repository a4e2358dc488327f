"""The warehouse: a store with sequential surrogate keys and a change feed of uncommitted writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.operators.changes import as_inserts, diff_rows
from hourledger.operators.keyed import assign_ids, union_all
from hourledger.schemas import FOREIGN_KEYS, WAREHOUSE_TABLES, Table
from hourledger.session import materialize, run_concurrently
from hourledger.sources.folder import FolderSource, Tables, TableSource
from hourledger.sources.store import Store


class Warehouse(Store):
    """The ``stg``, ``dds`` and ``cdm`` layers at one location."""

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open an existing warehouse. A mistyped ``location`` raises an error instead of starting an empty one."""
        warehouse = cls(spark, location)
        if not warehouse.version:
            raise FileNotFoundError(
                f"No warehouse has been created at {warehouse.location}."
            )
        return warehouse

    @classmethod
    def cloned_from(
        cls, source: FolderSource, tables: Sequence[Table], location: str | None = None
    ) -> "Warehouse":
        """Create a warehouse from the given ``tables`` of ``source``, leaving the other tables empty.

        This is a shallow clone: it references the files of ``source`` and writes its own changes separately.
        """
        warehouse = cls.at(source.spark, location)
        if warehouse.version:
            raise FileExistsError(
                f"There is a warehouse at {warehouse.location} already."
            )
        run_concurrently(
            source.spark, *(partial(source.read_checked, table) for table in tables)
        )
        for table in WAREHOUSE_TABLES:
            warehouse.link(table, [source.path_of(table)] if table in tables else [])
        warehouse.publish()
        return warehouse

    @property
    def mart_is_whole(self) -> bool:
        """Whether the mart is known to aggregate all facts. After tables are imported, it must be rebuilt first."""
        return self.notes.get("mart_is_whole", False)

    @mart_is_whole.setter
    def mart_is_whole(self, is_complete: bool) -> None:
        self.notes["mart_is_whole"] = is_complete

    def last_id(self, table: Table) -> int:
        """Return the table's id high-water mark. The next write must assign ids above it."""
        self.note_last_ids([table])
        return self.notes["last_ids"][table.path]

    def note_last_ids(self, tables: Sequence[Table]) -> None:
        """Update the id high-water marks of ``tables`` in a single job.

        The first call also scans each table's children, so that a new id cannot match an orphaned foreign key.
        The marks are committed with the tables, so later calls read only the folders written since, if any.
        """
        last_ids = self.notes.setdefault("last_ids", {})
        read_until = self.notes.setdefault("ids_read_until", {})
        id_dfs = []
        for table in tables:
            to_scan = {table: self.folders_after(table, read_until.get(table.path))}
            if table.path not in last_ids:
                to_scan |= {
                    child: self.folders(child)
                    for child, parents in FOREIGN_KEYS.items()
                    if table in parents
                }
            exprs = f"'{table.path}' AS path", f"{table.id_column} AS id"
            id_dfs += [
                self.read(source, folders).selectExpr(*exprs)
                for source, folders in to_scan.items()
                if folders
            ]
        max_ids = (
            dict(union_all(id_dfs).groupBy("path").agg(F.max("id")).collect())
            if id_dfs
            else {}
        )
        for table in tables:
            last_ids[table.path] = max(
                max_ids.get(table.path) or 0, last_ids.get(table.path, 0)
            )
            read_until[table.path] = next(reversed(self.folders(table)), None)

    def folders_after(self, table: Table, last_seen: str | None) -> list[str]:
        """Return the folders added after ``last_seen``, or all folders if it is no longer part of the table."""
        folders = self.folders(table)
        return (
            folders[folders.index(last_seen) + 1 :] if last_seen in folders else folders
        )

    def insert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append rows with new ids, assigned deterministically by unique ``key_cols``, and return them as written."""
        return self.append(
            table, assign_ids(df, table.id_column, self.last_id(table), key_cols)
        )

    def pending_folders(self, table: Table) -> tuple[list[str], list[str]]:
        """Return the folders removed from the table and those added to it since the last commit."""
        before = self.folders(table, published=True)
        after = self.folders(table)
        unchanged = set(before) & set(after)
        return [path for path in before if path not in unchanged], [
            path for path in after if path not in unchanged
        ]

    def pending_changes(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Return the change feed from the last commit to the current state for each modified table.

        Only added and removed folders are read. Row-level diffs are materialized, so they are computed only once.
        """

        def build_feed(table: Table) -> DataFrame:
            removed, added = self.pending_folders(table)
            if not removed:
                return as_inserts(self.read(table, added), [table.id_column])
            before_and_after = self.read(table, removed), self.read(table, added)
            return materialize(
                diff_rows(*before_and_after, [table.id_column], table.columns)
            )

        changed = [table for table in tables if any(self.pending_folders(table))]
        return dict(
            zip(
                changed,
                run_concurrently(
                    self.spark, *(partial(build_feed, table) for table in changed)
                ),
            )
        )


@dataclass(frozen=True)
class LayeredSource:
    """Reads stored tables from one source and raw input tables from another."""

    stored: TableSource
    raw: TableSource | None = None

    def read(self, table: Table) -> DataFrame:
        source = self.raw if table.layer == "input" else self.stored
        if source is None:
            raise FileNotFoundError(
                f"The raw table {table.name} is needed, and a warehouse alone does not hold it."
            )
        return source.read(table)


def get_underlying_warehouse(source: TableSource) -> Warehouse | None:
    """Return the warehouse backing ``source``, or None if it has none, as with a plain folder of tables."""
    stored = source.stored if isinstance(source, LayeredSource) else source
    return stored if isinstance(stored, Warehouse) else None


def open_tables(spark: SparkSession, source: Tables) -> TableSource:
    """Open a location as a warehouse if it has one, else as a folder of tables. Return a ``TableSource`` as is."""
    if not isinstance(source, str | PathLike):
        return source
    warehouse = Warehouse(spark, str(source))
    return (
        LayeredSource(warehouse)
        if warehouse.version
        else FolderSource(spark, str(source))
    )
