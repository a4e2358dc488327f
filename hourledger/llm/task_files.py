"""Direct file I/O from Spark tasks, on any shared file system supported by Arrow."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def created_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed attempt leaves only a temporary file, which Spark's file listing ignores."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    file_system.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", uri))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
