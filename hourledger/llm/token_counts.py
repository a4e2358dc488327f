"""Count tokens per document in flat, unindexed files of token ids.

Documents are delimited only by a trailing separator. Files are split into blocks regardless of document boundaries,
and each block is scanned for separators independently. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the end offset of the last one.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from hourledger.llm.batches import Batches, Columns, map_batches
from hourledger.llm.task_files import open_file
from hourledger.session import materialize


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files at ``path``, which hold little-endian unsigned ids ``id_bytes`` wide.

    The columns are ``file``, ``position`` (zero-based document index in the file), ``start`` (token offset in the
    file), ``n_tokens`` (excluding the separator) and ``terminated``.

    A document may span any number of blocks, but not multiple files. Adjacent separators produce an empty document.
    Ids after a file's last separator form a document that is not ``terminated``. Empty files and directories produce
    no rows. A file that ends in the middle of an id fails the job.
    """
    if (
        id_bytes not in (1, 2, 4, 8)
        or not 0 <= separator < 1 << 8 * id_bytes
        or block_tokens < 1
    ):
        raise ValueError(
            "id_bytes must be 1, 2, 4 or 8 and hold the separator, and block_tokens must be positive"
        )
    block_bytes = block_tokens * id_bytes

    def scan_blocks(batches: Batches) -> Iterator[Columns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_path = row["path"]
            file_size = row["length"]
            block_index = row["block"]
            if file_size % id_bytes:
                raise ValueError(f"{file_path} ends in the middle of an id")
            with open_file(file_path) as source:
                content = source.read_at(
                    min(block_bytes, file_size - block_index * block_bytes),
                    block_index * block_bytes,
                )
            ids = np.frombuffer(content, f"<u{id_bytes}")
            doc_ends = np.flatnonzero(ids == separator)
            if (block_index + 1) * block_bytes >= file_size and ids[-1] != separator:
                doc_ends = np.append(doc_ends, len(ids))
            doc_ends += block_index * block_tokens
            yield [
                [file_path],
                [file_size // id_bytes],
                [block_index],
                [len(doc_ends)],
                [doc_ends.max(initial=-1)],
                [doc_ends],
            ]

    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    block_indices = explode(sequence(lit(0), expr(f"(length - 1) div {block_bytes}")))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks_df = files_df.select(
        "path", "length", block_indices.alias("block")
    ).repartition(n_partitions, "path", "block")
    schema = "file string, file_tokens bigint, block bigint, found bigint, last_end bigint, ends array<bigint>"
    scanned_df = materialize(map_batches(blocks_df, scan_blocks, schema))

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan_df = scanned_df.select(
        "file",
        "block",
        coalesce(F.sum("found").over(preceding_window), lit(0)).alias("found_before"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    boundaries_df = scanned_df.join(prefix_scan_df, ["file", "block"]).withColumn(
        "previous", previous_ends
    )
    documents_df = boundaries_df.select(
        "file",
        "file_tokens",
        "found_before",
        posexplode(arrays_zip("previous", "ends")),
    )
    return documents_df.selectExpr(
        "file",
        "found_before + pos AS position",
        "col.previous + 1 AS start",
        "col.ends - col.previous - 1 AS n_tokens",
        "col.ends < file_tokens AS terminated",
    )
