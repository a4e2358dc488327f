"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = get_file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_file_signatures(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Recursively list the URI, size and modification time of each file at or below ``path``."""
    fs, hadoop_path = get_file_system(spark, path)
    signatures = []
    for status in fs.listStatus(hadoop_path):
        uri = status.getPath().toString()
        if status.isDirectory():
            signatures += list_file_signatures(spark, uri)
        else:
            signatures.append((uri, status.getLen(), status.getModificationTime()))
    return sorted(signatures)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def find_last_sequence_number(
    spark: SparkSession, folder: str, name_template: str
) -> int:
    """Return the highest n for which the file ``name_template.format(n)`` exists, or 0 if there is none.

    Uses exponential search to avoid listing the folder, so files must be numbered consecutively from 1.
    """
    fs, hadoop_path = get_file_system(spark, folder)

    def is_missing(number: int) -> bool:
        return not fs.exists(hadoop_path.suffix("/" + name_template.format(number)))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def parquet_has_rows(spark: SparkSession, folder: str) -> bool:
    """Return whether a Parquet folder written by Spark has any rows. Runs no job and reads at most one footer."""
    fs, pattern = get_file_system(spark, f"{folder}/part-*")
    part_files = fs.globStatus(pattern)
    if len(part_files) != 1:  # only the first task writes a file for an empty partition
        return len(part_files) > 1
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        not reader.readFooter(spark._jsc.hadoopConfiguration(), part_files[0])
        .getBlocks()
        .isEmpty()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
    fs, hadoop_path = get_file_system(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
