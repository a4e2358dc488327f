"""Exactly-once writes from a stream into a store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from hourledger.operators.keyed import latest_per_key
from hourledger.schemas import Table
from hourledger.session import short_lived_tables
from hourledger.sources.store import Store

# Compaction threshold. Each micro-batch adds a folder per table, so long-running streams need to merge them.
MAX_FOLDERS = 32


def build_store_writer(
    stream: DataFrame, location: str, process_batch: Callable[[Store, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` per micro-batch against this stream's own store at ``location``.

    All table changes are committed atomically with the batch id, so a batch that Spark replays after a failure
    is detected and changes nothing. Set a trigger and call ``start()`` on the result.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        store = Store(rows.sparkSession, location)
        if store.notes.get("last_batch", -1) >= batch_id:
            rows.write.format("noop").mode(
                "append"
            ).save()  # Stateful operators must still process the batch.
            return
        with short_lived_tables(store.spark):
            process_batch(store, rows)
        store.notes["last_batch"] = batch_id
        store.publish()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{location}/_progress"
    )
    return writer.foreachBatch(write_batch)


def append_batch(store: Store, table: Table, rows: DataFrame) -> None:
    """Append a micro-batch to a table, with tiered compaction.

    Every ``MAX_FOLDERS`` folders in a tier are merged into one folder in the next tier, so both the folder count
    and write amplification grow logarithmically with the number of non-empty batches.
    """
    previous_folders = store.folders(table)
    store.append(table, rows)
    if store.folders(table) == previous_folders:
        return
    counters = store.notes.setdefault("batches_with_rows", {})
    batch_count = counters[table.path] = counters.get(table.path, 0) + 1
    num_to_compact = 1
    while batch_count % MAX_FOLDERS == 0:
        batch_count //= MAX_FOLDERS
        num_to_compact += MAX_FOLDERS - 1
    if num_to_compact > 1:
        folders = store.folders(table)
        store.link(table, folders[:-num_to_compact])
        store.append(table, store.read(table, folders[-num_to_compact:]))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost is proportional to the batch size.

    Changed rows are appended with the store version, and reads return the latest version of each key.
    """

    name: str
    ddl: str
    keys: tuple[str, ...]

    @property
    def table(self) -> Table:
        return Table("live", self.name, f"{self.ddl}, written_in bigint")

    def read(self, store: Store, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi-join on the key columns in ``keys_df``."""
        rows = store.read(self.table)
        if keys_df is not None:
            rows = rows.join(keys_df.distinct(), keys_df.columns, "left_semi")
        return latest_per_key(rows, self.keys, ["written_in"]).select(
            *self.table.columns[:-1]
        )

    def upsert(self, store: Store, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` and return them as written. Keys must be unique. Call at most once per batch."""
        if len(store.folders(self.table)) >= MAX_FOLDERS:
            store.replace(
                self.table,
                self.read(store).withColumn("written_in", lit(store.version)),
            )
        return store.append(
            self.table, rows.withColumn("written_in", lit(store.version + 1))
        ).drop("written_in")
