"""A store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is ever overwritten or deleted. A numbered commit file lists the
folders that make up each table, and readers use the latest commit. A job that stops before committing therefore
leaves no visible changes and can safely be rerun. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hourledger.operators.keyed import union_all
from hourledger.schemas import Table
from hourledger.session import PARQUET_WRITE_OPTIONS, scratch_dir
from hourledger.sources import files
from hourledger.sources.folder import conform_to_schema

_COMMIT_NAME = "{:010d}.json"
_NULL_PART = (
    "__HIVE_DEFAULT_PARTITION__"  # Spark's placeholder for a null partition value
)


class Store:
    """The tables at ``location`` as of the latest commit, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.version = files.find_last_sequence_number(
            spark, f"{self.location}/_commits", _COMMIT_NAME
        )
        commit = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = commit.get(
            "notes", {}
        )  # small metadata values committed with the tables
        self._published: dict[str, dict] = commit.get("tables", {})
        self._current = dict(self._published)

    @classmethod
    def at(cls, spark: SparkSession, location: str | None = None) -> Self:
        """Open the store at ``location``, or a new one in a scratch directory if no location is given."""
        return cls(spark, location or scratch_dir(spark, cls.__name__.lower()))

    def reopen(self) -> Self:
        """Return a new instance at the latest commit, without this instance's uncommitted changes."""
        return type(self)(self.spark, self.location)

    def tables(self) -> list[Table]:
        return [
            Table(*path.split("/"), partition_by=tuple(entry["partition_by"]))
            for path, entry in self._current.items()
        ]

    def folders(self, table: Table, published: bool = False) -> list[str]:
        """Return the table's data folders, oldest first. With ``published``, ignore uncommitted changes."""
        entry = (self._published if published else self._current).get(table.path, {})
        return [
            path if ":" in path else f"{self.location}/{path}"
            for path in entry.get("folders", [])
        ]

    def folders_holding(
        self, table: Table, partition_values: Collection[str]
    ) -> list[str]:
        """Return the folders for the given ``split_by`` values, plus those with no known partition value."""
        return [
            folder
            for folder in self.folders(table)
            if part_of(folder) in (None, *partition_values)
        ]

    def schema_of(self, table: Table) -> str:
        return table.ddl or self._current[table.path]["ddl"]

    def read(self, table: Table, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given folders. The result is a snapshot that later writes do not affect."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.schema_of(table)).limit(
                0
            )  # lets the optimiser prune it
        reader = self.spark.read.schema(self.schema_of(table))
        if table.partition_by:
            return union_all(reader.parquet(folder) for folder in folders)
        return reader.parquet(*folders)

    def append(
        self, table: Table, df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows, if any, and return them as written. ``extra_cols`` are stored with the table's columns."""
        return self._write(table, df, self.folders(table), extra_cols)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the rows as written. ``df`` may derive from the table itself."""
        return self._write(table, df, [])

    def link(
        self, table: Table, folders: Sequence[str], ddl: str | None = None
    ) -> None:
        """Register existing Parquet folders as the table's entire contents, without copying them."""
        paths = [
            files.qualify_path(self.spark, folder).removeprefix(f"{self.location}/")
            for folder in folders
        ]
        self._current[table.path] = {
            "ddl": ddl or self.schema_of(table),
            "partition_by": list(table.partition_by),
            "folders": paths,
        }

    def clear(self, table: Table) -> None:
        self.link(table, [])

    def publish(self) -> None:
        """Commit all changes atomically. Raises ``FileExistsError`` if another writer committed first."""
        commit = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._current,
        }
        files.create_text_atomically(
            self.spark,
            self._commit_path(self.version + 1),
            json.dumps(commit, indent=1),
        )
        self.version = commit["version"]
        self._published = dict(self._current)

    def set_aside(self, name: str) -> None:
        """Save uncommitted changes as a draft, invisible to readers, that a later writer can ``take_up``."""
        draft = json.dumps({"notes": self.notes, "tables": self._current})
        files.create_text_atomically(
            self.spark, self._draft_path(name, uuid.uuid4().hex[:12]), draft
        )

    def take_up(self, name: str) -> bool:
        """Restore a draft saved by ``set_aside`` since the last commit, if its folders still exist."""
        for path in files.glob_paths(self.spark, self._draft_path(name, "*")):
            draft = json.loads(files.read_text(self.spark, path))
            managed = (
                folder
                for entry in draft["tables"].values()
                for folder in entry["folders"]
                if ":" not in folder
            )
            if all(
                files.exists(self.spark, f"{self.location}/{folder}")
                for folder in managed
            ):
                self.notes, self._current = draft["notes"], draft["tables"]
                return True
        return False

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders from earlier versions and aborted runs. No active run writes to them."""
        referenced = {
            folder
            for table in self.tables()
            for folder in self.folders(table, published=True)
        }
        all_folders = files.glob_paths(
            self.spark, f"{self.location}/*/*/{'[0-9]' * 10}-*"
        )
        candidates = [
            path
            for path in all_folders
            if int(path.rpartition("/")[2].partition("-")[0]) <= self.version
        ]
        parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = [
            files.glob_paths(self.spark, f"{path}/*=*") if path in parents else [path]
            for path in candidates
        ]
        return [folder for folder in chain(*candidates) if folder not in referenced]

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/_commits/{_COMMIT_NAME.format(version)}"

    def _draft_path(self, name: str, attempt_id: str) -> str:
        return (
            f"{self.location}/_drafts/{self.version + 1:010d}/{name}-{attempt_id}.json"
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        base_folders: list[str],
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        folder = f"{self.location}/{table.path}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        split_by = (
            [table.split_by] if table.split_by and table.split_by in df.columns else []
        )
        df = conform_to_schema(df, table, *extra_cols, *split_by)
        df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
            folder, partitionBy=[*table.partition_by, *split_by] or None
        )
        if split_by:
            new_folders = files.glob_paths(self.spark, f"{folder}/*=*")
        else:
            new_folders = (
                [folder]
                if table.partition_by or files.parquet_has_rows(self.spark, folder)
                else []
            )
        self.link(table, [*base_folders, *new_folders], table.ddl or df.schema.toDDL())
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        return written_df.select([name for name in df.columns if name not in split_by])


def part_of(folder: str) -> str | None:
    """Return the ``split_by`` partition value in a folder's name, or None if it is absent or null."""
    value = folder.rpartition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PART) else value


def publish_table(
    table: Table, df: DataFrame, location: str | None = None
) -> DataFrame:
    """Replace one table in the store at ``location``, commit, and return the rows as written."""
    store = Store.at(df.sparkSession, location)
    written_df = store.replace(table, df)
    store.publish()
    return written_df
