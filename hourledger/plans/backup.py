"""Create and restore timestamped warehouse backups.

Each backup is a separate store in a folder named after its timestamp. It is complete once it is published.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourledger.operators.summaries import count_rows
from hourledger.schemas import Table
from hourledger.session import run_concurrently
from hourledger.sources import files
from hourledger.sources.store import Store

STAMP_FORMAT = "%Y%m%d%H%M%S"


class UnusableBackup(Exception):
    """Raised when a backup is incomplete or its row counts do not match the recorded ones."""


def default_backups_dir(warehouse: Store) -> str:
    return f"{warehouse.location}/backups"


def take_backup(
    warehouse: Store,
    at: datetime,
    backups_dir: str | None = None,
    incremental: bool = False,
) -> Store:
    """Copy every table and record its row count.

    Completed backups are immutable. If one exists with the same timestamp and warehouse state (e.g. after a failed
    load), it is returned; if its state differs, the new backup's timestamp is advanced by one second.

    An ``incremental`` backup copies only the folders written since the last completed backup and references that
    backup for the rest. Its cost is proportional to the changes, but earlier backups must be retained.
    """
    spark = warehouse.spark
    timestamp = at.strftime(STAMP_FORMAT)
    backups_dir = backups_dir or default_backups_dir(warehouse)
    table_folders = {
        table.path: warehouse.folders(table) for table in warehouse.tables()
    }
    backup = Store(spark, f"{backups_dir}/{timestamp}")
    if backup.version:
        is_unchanged = backup.notes["copied_from"] == table_folders
        return (
            backup
            if is_unchanged
            else take_backup(
                warehouse, at + timedelta(seconds=1), backups_dir, incremental
            )
        )

    base = latest_backup(spark, backups_dir) if incremental else None
    base_counts, to_copy = {}, {}
    for table in warehouse.tables():
        num_backed_up = _count_backed_up_folders(base, table, table_folders[table.path])
        backup.link(
            table,
            base.folders(table) if num_backed_up else [],
            warehouse.schema_of(table),
        )
        base_counts[table.path] = (
            base.notes["row_counts"][table.path] if num_backed_up else 0
        )
        if new_folders := table_folders[table.path][num_backed_up:]:
            to_copy[table] = warehouse.read(table, new_folders)
    copy_jobs = [partial(backup.append, table, df) for table, df in to_copy.items()]
    copied_counts, *_ = run_concurrently(
        spark, partial(_row_counts, to_copy), *copy_jobs
    )
    backup.notes = {
        "stamp": timestamp,
        "row_counts": {
            path: count + copied_counts.get(path, 0)
            for path, count in base_counts.items()
        },
        "copied_from": table_folders,
        "warehouse_notes": warehouse.notes,
    }
    backup.publish()
    return backup.reopen()


def _count_backed_up_folders(
    backup: Store | None, table: Table, folders: list[str]
) -> int:
    """Count the table's leading folders that are already backed up. Return 0 if it has since been overwritten."""
    backed_up = backup.notes["copied_from"].get(table.path, []) if backup else []
    return len(backed_up) if folders[: len(backed_up)] == backed_up else 0


def latest_backup(spark: SparkSession, backups_dir: str) -> Store | None:
    """Return the most recent completed backup, if any."""
    backups = (
        Store(spark, folder)
        for folder in reversed(files.glob_paths(spark, f"{backups_dir}/[0-9]*"))
    )
    return next((backup for backup in backups if backup.version), None)


def restore_backup(backup: Store, warehouse: Store) -> None:
    """Overwrite the warehouse with a backup. Readers see it only after its row counts are verified."""
    if not backup.version:
        raise UnusableBackup(f"There is no finished backup at {backup.location}.")
    for table in warehouse.tables():
        warehouse.clear(table)
    tables = backup.tables()
    restored = run_concurrently(
        backup.spark,
        *(partial(_restore_table, table, backup, warehouse) for table in tables),
    )
    actual_counts = _row_counts(dict(zip(tables, restored)))
    if mismatched := [
        path
        for path, expected in backup.notes["row_counts"].items()
        if actual_counts[path] != expected
    ]:
        raise UnusableBackup(
            f"{', '.join(mismatched)} in {backup.location}: not the recorded number of rows."
        )
    warehouse.notes = backup.notes["warehouse_notes"]
    warehouse.publish()


def _restore_table(table: Table, backup: Store, warehouse: Store) -> DataFrame:
    warehouse.link(table, [], backup.schema_of(table))
    return (
        warehouse.append(table, backup.read(table))
        if backup.folders(table)
        else warehouse.read(table)
    )


def _row_counts(tables: Mapping[Table, DataFrame]) -> dict[str, int]:
    dfs = {table.path: df for table, df in tables.items()}
    return dict(count_rows(dfs, "path").collect()) if dfs else {}
