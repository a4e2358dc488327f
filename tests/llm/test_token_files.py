"""Tests for encoding with the tokenizers library, seekable token files, and token counting in flat files."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from hourledger.llm import queries, tokenizing
from hourledger.llm.token_counts import count_tokens
from hourledger.llm.token_frames import read_token_frames, write_token_frames
from hourledger.llm.tokenizing import TextEncoder, read_tokenizer_file
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_text

FRAGMENTS = [*" \n\t\r\x1c  ́\x00'.,!1aZé梦Σ", "'s", "the", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file(queries.WORD_VOCABULARY).decode())


@pytest.fixture(scope="module")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, read_tokenizer_file(queries.WORD_VOCABULARY))


def get_expected_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "MEMO_IDS", 500)
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_file(name).decode())
    encoder = TextEncoder(spark, read_tokenizer_file(name))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts), 1)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            get_expected_token_ids(reference_tokenizer, text) for text in texts
        ]

    check()


def test_falls_back_to_full_text_encoding_when_tokens_span_words(spark):
    tokenizer = Tokenizer(models.BPE({"f": 2, " ": 3, "t": 4, "f ": 5}, [("f", " ")]))
    assert TextEncoder(spark, tokenizer.to_str().encode()).encode(pa.array(["f t"]), 1)[
        0
    ].tolist() == [5, 4, 1]


def test_token_files_contain_all_documents_in_order_and_are_valid_zstd(
    spark, tmp_path, library, encoder
):
    rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(30_000, 1)),
        (None, "last"),
    ]
    write_token_frames(
        create_documents_df(spark, rows[::-1]),
        str(tmp_path),
        encoder,
        1,
        text_per_file=40,
    )
    expected = [get_expected_token_ids(library, text) for _, text in rows]
    offsets = np.cumsum([0, *map(len, expected)])
    actual = read_token_frames(spark, str(tmp_path)).collect()
    assert sorted(actual, key=lambda row: row.start) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected)
    ]
    files = sorted((tmp_path / "frames").iterdir())
    compressed = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) > 2 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        expected, []
    )


def test_decompresses_only_requested_frames_and_detects_corruption(
    spark, tmp_path, library, encoder
):
    write_token_frames(
        create_documents_df(spark, [(n, generate_text(5, n)) for n in range(9)]),
        str(tmp_path),
        encoder,
        70_000,
    )
    # Deliberately corrupt one byte of the first frame.
    file = min((tmp_path / "frames").iterdir())
    content = bytearray(file.read_bytes())
    content[14] ^= 1
    file.write_bytes(content)
    requested_ids_df = spark.createDataFrame(
        [(3,), (4,), (4,), (7,), (99,)], "doc_id bigint"
    )
    actual = collect_sorted_rows(
        read_token_frames(spark, str(tmp_path), requested_ids_df), "doc_id", "ids"
    )
    assert actual == [
        (n, [*get_expected_token_ids(library, generate_text(5, n))[:-1], 70_000])
        for n in (3, 4, 7)
    ]
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_frames(spark, str(tmp_path)).collect()
    file.write_bytes(content[:-3])
    with pytest.raises(PythonException, match="no seek table"):
        read_token_frames(spark, str(tmp_path), requested_ids_df).collect()


def test_empty_input_writes_empty_catalog_and_overwrite_fails(spark, tmp_path, encoder):
    write_token_frames(create_documents_df(spark, []), str(tmp_path), encoder, 1)
    with pytest.raises(Exception, match="already exists"):
        write_token_frames(
            create_documents_df(spark, [(1, "more")]), str(tmp_path), encoder, 1
        )
    assert read_token_frames(spark, str(tmp_path)).collect() == []


def test_stored_token_digests_query_matches_reference_tokenizer(
    spark, samples, library
):
    expected, start = [], 0
    for row in (
        pq.read_table(samples / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = get_expected_token_ids(library, row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        collect_sorted_rows(
            queries.stored_token_digests(spark, str(samples / "sf0.001"))
        )
        == expected
    )


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 1 << 20)])
def test_counts_tokens_in_documents_spanning_blocks(
    spark, tmp_path, id_bytes, block_tokens
):
    # Adjacent IDs 256 and 512 contain the separator's byte pattern at an unaligned offset.
    files = {
        "random.bin": np.random.default_rng(1)
        .choice([1, 256, 512, 0, 9], 300)
        .tolist(),
        "with space.bin": [1, 1, *[5] * 200, 1, 7, 1],
        "open.bin": [5] * 14,
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        np.array(ids, f"<u{id_bytes}").tofile(tmp_path / name)
        docs = "".join("|" if token_id == 1 else "x" for token_id in ids).split("|")
        for position, doc in enumerate(docs if docs[-1] else docs[:-1]):
            start = sum(map(len, docs[:position])) + position
            expected.append(
                (
                    f"file:{tmp_path}/{name}",
                    position,
                    start,
                    len(doc),
                    position < len(docs) - 1,
                )
            )
    assert collect_sorted_rows(
        count_tokens(spark, str(tmp_path), 1, id_bytes, block_tokens)
    ) == sorted(expected)


def test_count_tokens_handles_empty_directory_and_rejects_invalid_ids(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 1).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x01")
    with pytest.raises(Exception, match="middle of an id"):
        count_tokens(spark, str(tmp_path), 1)
    with pytest.raises(ValueError):
        count_tokens(spark, str(tmp_path), 70_000)
