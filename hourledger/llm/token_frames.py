"""Compressed token files with random access to individual documents.

The files use the Zstandard seekable format, so any zstd tool can decompress one into a flat array of little-endian ids.
Each file contains:

- one independent frame per document;
- a skippable frame with the token id width and the ``doc_id`` of each frame;
- the seek table, a skippable frame with each frame's compressed size, decompressed size and checksum.

A dataset directory holds these files in ``frames/``, and a Parquet table in ``catalog/`` that maps each document to its
file and frame. The catalog is committed last, so only the output of a completed run can be read.
"""

import struct
from array import array
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
)

from hourledger.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    offsets_of,
    find_run_boundaries,
    text_slices,
)
from hourledger.llm.documents import select_keyed_texts
from hourledger.llm.task_files import created_file, open_file
from hourledger.llm.tokenizing import TextEncoder
from hourledger.sources.files import glob_paths, qualify_path

# Magic numbers and layouts of the seekable format. Our metadata frame may use any skippable magic but the seek table's.
DOCUMENTS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER, FOOTER = "<II", "<IBI"
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("unpacked", "<u4"), ("checksum", "<u4")])
# Metadata frame layout: checksum of the remaining payload, token id width in bytes, then the document entries.
DOCUMENTS_HEADER = "<IB"
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_CATALOG_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
_BYTES_PER_READ = 4 << 20


class DamagedFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_frames(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    end_id: int,
    level: int = 3,
    text_per_file: int = 512 << 20,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order across files.

    Each file covers at most about ``text_per_file`` bytes of text. ``output_dir`` must be empty or not yet exist.

    Null text is treated as empty and produces only ``end_id``. Every row gets one frame, regardless of text length.
    Rows with the same id are ordered by text hash, and null ids sort last. Extra columns are ignored. Empty input
    produces an empty catalog.
    """
    output_dir = qualify_path(docs.sparkSession, output_dir)
    if glob_paths(docs.sparkSession, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} already exists and is not empty.")
    id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    slice_bytes = min(SLICE_BYTES, text_per_file)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = text_slices(batches, slice_bytes)
        for file_index, first_slice in enumerate(slices):
            file_name = (
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            )
            file_slices = chain(
                [first_slice], islice(slices, text_per_file // slice_bytes - 1)
            )
            with created_file(f"{output_dir}/frames", file_name) as sink:
                doc_ids, n_tokens = _write_file(
                    sink, file_slices, encoder, end_id, id_bytes, level
                )
            yield [
                doc_ids,
                pa.repeat(file_name, len(doc_ids)),
                np.arange(len(doc_ids)),
                n_tokens,
            ]

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = (
        select_keyed_texts(docs)
        .select("row.*", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, write_partition, _CATALOG_SCHEMA).write.parquet(
        f"{output_dir}/catalog"
    )


def read_token_frames(
    spark: SparkSession,
    input_dir: str,
    requested_df: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``requested_df`` is given, only the frames for its ``doc_id`` values are fetched and decompressed; unknown ids
    are ignored. ``ids`` is an array or, with ``as_bytes``, a binary value of little-endian unsigned 32-bit integers.
    Every frame read is verified, and a corrupt frame makes the task raise ``DamagedFile``.
    """
    input_dir = qualify_path(spark, input_dir)
    catalog_df = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{input_dir}/catalog")
    preceding_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )  # Only one row per file
    files_df = catalog_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    files_df = files_df.select(
        "file",
        coalesce(F.sum("n_tokens").over(preceding_window), lit(0)).alias("start"),
    )
    if requested_df is not None:
        requested_ids_df = requested_df.select(col("doc_id").alias("asked"))
        matched_df = catalog_df.join(
            requested_ids_df, col("doc_id").eqNullSafe(col("asked")), "left_semi"
        )
        files_df = files_df.join(
            matched_df.groupBy("file").agg(
                sort_array(collect_list("frame")).alias("frames")
            ),
            "file",
        )

    def read_files(batches: Batches) -> Iterator[Columns]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/frames/{request['file']}") as source:
                try:
                    for doc_ids, starts, token_ids in _read_frames(
                        source, request.get("frames")
                    ):
                        values = [
                            (
                                doc_tokens.astype("<u4").tobytes()
                                if as_bytes
                                else doc_tokens.astype(np.int32)
                            )
                            for doc_tokens in token_ids
                        ]
                        yield [
                            doc_ids,
                            starts + request["start"],
                            [len(doc_tokens) for doc_tokens in token_ids],
                            values,
                        ]
                except (DamagedFile, zstandard.ZstdError) as error:
                    raise DamagedFile(f"{request['file']}: {error}") from error

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(files_df.repartition(n_partitions, "file"), read_files, schema)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _write_file(
    sink: pa.NativeFile,
    slices: Batches,
    encoder: TextEncoder,
    end_id: int,
    id_bytes: int,
    level: int,
) -> tuple[pa.Array, np.ndarray]:
    """Write one seekable file and return the ``doc_id`` and token count of each frame."""
    compressor = zstandard.ZstdCompressor(level=level)
    seek_entries, doc_entries = array("I"), []
    for batch in slices:
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        for doc_tokens in np.split(token_ids.astype(f"<u{id_bytes}"), offsets[1:-1]):
            content = doc_tokens.tobytes()
            seek_entries.extend(
                (
                    sink.write(compressor.compress(content)),
                    len(content),
                    _checksum(content),
                )
            )
        doc_entries.append(
            np.array(
                [
                    (doc_id or 0, doc_id is None)
                    for doc_id in batch["doc_id"].to_pylist()
                ],
                DOCUMENT_ENTRY,
            )
        )
    doc_entries = np.concatenate(doc_entries)
    metadata = bytes([id_bytes]) + doc_entries.tobytes()
    metadata = _build_skippable_frame(
        DOCUMENTS_MAGIC, struct.pack("<I", _checksum(metadata)) + metadata
    )
    seek_entries.extend((sink.write(metadata), 0, _checksum(b"")))
    seek_table = np.array(seek_entries, "<u4").view(SEEK_ENTRY)
    footer = struct.pack(FOOTER, len(seek_table), CHECKSUM_FLAG, FOOTER_MAGIC)
    sink.write(_build_skippable_frame(SEEK_TABLE_MAGIC, seek_table.tobytes() + footer))
    return (
        pa.array(doc_entries["doc_id"].copy(), mask=doc_entries["is_null"].copy()),
        seek_table["unpacked"][:-1] // id_bytes,
    )


def _read_footer_tables(source: pa.NativeFile) -> tuple[np.ndarray, np.ndarray, int]:
    """Read the seek entries, document entries and token id width from the end of a file."""
    header_size = struct.calcsize(SKIPPABLE_HEADER)
    footer_size = struct.calcsize(FOOTER)
    footer_start = source.size() - footer_size
    n_frames, _, magic = (
        struct.unpack(FOOTER, source.read_at(footer_size, footer_start))
        if footer_start >= 0
        else (0, 0, 0)
    )
    table_size = n_frames * SEEK_ENTRY.itemsize
    if magic != FOOTER_MAGIC or not 0 < table_size < footer_start:
        raise DamagedFile("no seek table at its end")
    seek_table = np.frombuffer(
        source.read_at(table_size, footer_start - table_size), SEEK_ENTRY
    )
    *_, metadata_start, metadata_end = offsets_of(seek_table["packed"]).tolist()
    if metadata_end + header_size + table_size != footer_start:
        raise DamagedFile("the seek table does not match its size")
    metadata = source.read_at(metadata_end - metadata_start, metadata_start)[
        header_size:
    ]
    checksum, id_bytes = struct.unpack_from(DOCUMENTS_HEADER, metadata)
    if checksum != _checksum(metadata[4:]):
        raise DamagedFile("the list of documents does not match its checksum")
    return (
        seek_table[:-1],
        np.frombuffer(
            metadata, DOCUMENT_ENTRY, offset=struct.calcsize(DOCUMENTS_HEADER)
        ),
        id_bytes,
    )


def _read_frames(
    source: pa.NativeFile, frames: list[int] | None
) -> Iterator[tuple[pa.Array, np.ndarray, list]]:
    """Yield document ids, token offsets within the file and token ids for ``frames``, or for all frames if None.

    Reads of adjacent frames are coalesced.
    """
    seek_table, doc_entries, id_bytes = _read_footer_tables(source)
    compressed_offsets = offsets_of(seek_table["packed"])
    decompressed_offsets = offsets_of(seek_table["unpacked"])
    frames = np.arange(len(seek_table)) if frames is None else np.array(frames)
    decompressor = zstandard.ZstdDecompressor()
    for start, end in pairwise(
        find_run_boundaries(
            frames
            - np.arange(len(frames))
            + decompressed_offsets[frames] // _BYTES_PER_READ
        )
    ):
        frame_run, token_ids = frames[start:end], []
        read_offset = compressed_offsets[frame_run[0]]
        compressed = source.read_at(
            compressed_offsets[frame_run[-1] + 1] - read_offset, read_offset
        )
        for frame in frame_run:
            content = decompressor.decompress(
                compressed[
                    compressed_offsets[frame]
                    - read_offset : compressed_offsets[frame + 1]
                    - read_offset
                ]
            )
            if _checksum(content) != seek_table["checksum"][frame]:
                raise DamagedFile(f"frame {frame} does not match its checksum")
            token_ids.append(np.frombuffer(content, f"<u{id_bytes}"))
        yield pa.array(
            doc_entries["doc_id"][frame_run], mask=doc_entries["is_null"][frame_run]
        ), decompressed_offsets[frame_run] // id_bytes, token_ids
