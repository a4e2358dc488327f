"""Tests for SentencePiece encoding and decoding, checked against the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hourledger.llm import queries
from hourledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from hourledger.llm.tokenizing import read_tokenizer_file
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_tokenizer_file(queries.PIECE_MODEL)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model protobuf containing ``<unk>`` and the given pieces."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def assert_matches_library(model: bytes, fragments: list[str]) -> None:
    codec = PieceCodec(model)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == reference_tokenizer.encode(texts)
        assert codec.decode(ids).to_pylist() == [
            reference_tokenizer.decode(piece_ids) for piece_ids in ids.to_pylist()
        ]

    check()


def test_bpe_model_matches_sentencepiece(model):
    assert_matches_library(
        model,
        [
            *" \n\r\t▁.;aaeé梦😀𝒳1",
            "   ",
            " " * 17,
            "the",
            "ing",
            "tion",
            "er",
            "==",
            "<s>",
        ],
    )


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "bc",
        "ca",
        "▁ab",
        "abc",
        "▁c",
        "bca",
        "cx",
    ]
    assert_matches_library(
        build_unigram_model({piece: -rng.uniform(1, 6) for piece in pieces}),
        [*"aabbcc xy", "abc"],
    )


def test_rejects_model_with_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        PieceCodec(build_unigram_model({"a": -1, "a▁a": -2}))


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
        (21, generate_text(30_000, 1)),
    ]
    encoded_rows = encode_pieces(
        create_documents_df(spark, [*rows, (22, "a▁mark")]), model
    ).collect()
    assert [row.doc_id for row in encoded_rows if not row.round_trip] == [22]
    assert all(row.n_pieces == len(row.piece_ids) for row in encoded_rows)
    rows_to_decode = [row[:2] for row in encoded_rows] + [
        (30, None),
        (31, [1, None, -1, 10**6, 2]),
        (32, [3 + 0xC3]),
    ]
    decoded_df = decode_pieces(
        add_conflicting_columns(
            spark.createDataFrame(rows_to_decode, "doc_id bigint, piece_ids array<int>")
        ),
        model,
    )
    expected = [(doc_id, text or "") for doc_id, text in rows] + [
        (22, "a mark"),
        (30, ""),
        (31, " ⁇ " * 3),
        (32, "�"),
    ]
    assert_same_rows(decoded_df.collect(), expected)


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_document_pieces_query_matches_sentencepiece(spark, samples, model):
    corpus = (
        pq.read_table(samples / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected_ids = SentencePieceProcessor(model_proto=model).encode(corpus["text"])
    actual = collect_sorted_rows(
        queries.document_pieces(spark, str(samples / "sf0.001"))
    )
    assert actual == [
        (doc_id, piece_ids, len(piece_ids), True)
        for doc_id, piece_ids in zip(corpus["doc_id"], expected_ids)
    ]
