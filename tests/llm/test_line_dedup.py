"""Tests for line, paragraph and passage deduplication."""

import random

import pytest
from pyspark.sql.functions import col, lit

from hourledger.llm.line_dedup import (
    WINNOW_WIDTH,
    SpanDedupConfig,
    remove_duplicate_spans,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_words,
)


def test_line_dedup_matches_sequential_reference(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    unique_lines = [f"é😀 {generate_text(5, seed)}" for seed in range(60)]
    formatters = (str, str.upper, lambda line: "  " + line.replace(" ", " \t"))
    texts = {
        n: "".join(
            rng.choice(formatters)(rng.choice(unique_lines)) + "\n" for _ in range(4)
        )
        for n in range(40)
    }
    seen, expected = set(), dict.fromkeys(texts, "")
    for doc_id, text in texts.items():
        for line in text.splitlines(keepends=True):
            if (dedup_key := tuple(line.lower().split())) not in seen:
                expected[doc_id] += line
                seen.add(dedup_key)
    actual = remove_duplicate_spans(
        create_documents_df(spark, reversed(texts.items()))
    ).collect()
    assert {row.doc_id: row.text for row in actual} == expected
    for row in actual:
        remaining_text = texts[row.doc_id]
        for span in reversed(row.removed):
            assert span.kept_in <= row.doc_id and span.n_words == len(
                remaining_text[span.start : span.end].split()
            )
            remaining_text = remaining_text[: span.start] + remaining_text[span.end :]
        assert remaining_text == row.text


def test_detects_inline_fifty_word_duplicates_and_preserves_surrounding_text(spark):
    passages = {n: generate_words(50, n) for n in range(30)}
    rows = [
        (
            n,
            f"{generate_text(9, 100 + n)} {' '.join(words)} {generate_text(9, 200 + n)}",
        )
        for n, words in passages.items()
    ]
    for n, words in passages.items():
        wrapped = " ".join(words[:20]) + "\n" + " ".join(words[20:])
        rows.append(
            (
                100 + n,
                f"{generate_text(n + 1, 300 + n)} {wrapped} {generate_text(7, 400 + n)}",
            )
        )
    actual = {
        row.doc_id: row
        for row in remove_duplicate_spans(create_documents_df(spark, rows)).collect()
    }
    for doc_id, text in rows:
        if doc_id < 100:
            assert (actual[doc_id].text, actual[doc_id].removed) == (text, [])
        else:
            (span,) = actual[doc_id].removed
            assert span.kept_in == doc_id - 100 and span.n_words > 50 - WINNOW_WIDTH
            assert " ".join(text[span.start : span.end].split()) in " ".join(
                passages[doc_id - 100]
            )


def test_keeps_duplicate_paragraph_in_best_ranked_document(spark):
    first = generate_text(5, 1)
    second = generate_text(5, 2)
    other = generate_text(5, 3)
    rows = [
        (1, f"{first}\n{second}\n\n{other}\n{first}"),
        (2, f"{first} {second}\n \nThe end."),
        (3, "The end."),
    ]
    actual = remove_duplicate_spans(
        create_documents_df(spark, rows),
        SpanDedupConfig("paragraph", None),
        rank=-col("doc_id"),
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        **dict(rows),
        1: f"\n{other}\n{first}",
    }


def test_preserves_edge_case_rows_and_passthrough_columns(spark):
    line = generate_text(6, 1)
    long_text = generate_text(200_000, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line),
        (20, line),
        (None, line),
        (21, f"a\n{line}"),
        (21, "b"),
    ]
    actual_df = remove_duplicate_spans(
        create_documents_df(
            spark, [*rows, (30, long_text), (31, long_text)]
        ).withColumn("removed", lit(1))
    )
    assert actual_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "removed"]
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, line),
        (20, line),
        (None, ""),
        (21, "a\n"),
        (21, "b"),
        (30, long_text),
        (31, ""),
    ]
    assert_same_rows(
        [row[:-1] for row in actual_df.collect()],
        [row + CONFLICTING_COLUMNS for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("settings", [{"kind": "page"}, {"passage_words": 3}])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SpanDedupConfig(**settings)
