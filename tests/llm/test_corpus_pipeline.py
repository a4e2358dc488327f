"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hourledger.llm.queries import PIECE_MODEL
from hourledger.llm.tokenizing import read_tokenizer_file
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
)

ITEM = generate_text(20, 1000)
PASSAGE = generate_text(80, 1001)
NOTICE = generate_text(8, 1002)
CLEAN_DOCS = {n: f"{NOTICE}\n{generate_text(200 + n, n)}" for n in range(40)}
# Synthetic spam, duplicates and benchmark contamination.
SPAM_DOCS = {100 + n: f"BUY!! NOW!! {n} " * 60 for n in range(12)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: replace_words(CLEAN_DOCS[1], [90]),
    202: f"{generate_text(70, 202)} {PASSAGE}\n{generate_text(70, 302)}",
    203: f"{generate_text(70, 203)} {PASSAGE}\n{generate_text(70, 303)}",
    204: f"{generate_text(100, 204)} {replace_words(ITEM, [9])}\n{generate_text(100, 304)}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | SPAM_DOCS | INJECTED_DOCS
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "n_chars": len(text)}
            for n, text in texts.items()
        ],
        "labels": [
            {"doc_id": n, "quality": int(n in CLEAN_DOCS)}
            for n in CLEAN_DOCS | SPAM_DOCS
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_filters_and_preserves_clean_documents(spark, corpus):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    )
    texts = {
        row.doc_id: reference_tokenizer.decode(row.piece_ids)
        for row in corpus_pipeline.run(spark, corpus).collect()
    }
    deduped = texts.pop(203)
    assert texts == CLEAN_DOCS | {202: INJECTED_DOCS[202]}
    assert (
        deduped.startswith(generate_text(70, 203))
        and deduped.endswith(generate_text(70, 303))
        and len(deduped.split()) < 155
    )


def test_passage_dedup_updates_n_chars_and_drops_emptied_documents(spark, corpus):
    rows = [
        (1, PASSAGE, None),
        (2, f"é rest\n{PASSAGE}", 1),
        (3, PASSAGE, 5),
        (4, None, 9),
        (5, "", 0),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, corpus)
    assert collect_sorted_rows(deduped_df) == [rows[0], (2, "é rest\n", 7), *rows[3:]]
    assert (
        deduped_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, stage):
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 500),
            *[(1, CLEAN_DOCS[1])] * 2,
            (None, "no id"),
            (2, generate_text(20_000, 2)),
        ],
    )
    actual_df = stage(spark, docs_df, corpus)
    assert {1, 2, 500, None} <= {row.doc_id for row in actual_df.collect()}
    assert stage is corpus_pipeline.encode or actual_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), corpus).collect() == []
