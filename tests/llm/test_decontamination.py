"""Tests for benchmark decontamination, checked against a brute-force sliding-window search."""

import random
from itertools import combinations

import pytest

from hourledger.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    add_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    item = generate_text(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            n,
            f"{generate_text(4, 50 + n)} {replace_words(item, positions)} {generate_text(3, 500 + n)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    for row in find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, [(7, item)])
    ).collect():
        match_positions = [
            4 + i for i in range(13) if i not in substitutions[row.doc_id]
        ]
        assert row[1:] == (
            (True, 1, [(7, match_positions[0], match_positions[-1])])
            if len(match_positions) == 11
            else (False, 0, [])
        )


def test_small_vocabulary_texts_match_brute_force_search(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abc", k=30) for _ in range(count)] for count in (6, 60)
    )

    def has_overlap(text: list[str], item: list[str]) -> bool:
        for shift in range(-29, 30):
            matches = [
                0 <= i + shift < 30 and text[i] == item[i + shift] for i in range(30)
            ]
            if any(sum(matches[i : i + 13]) >= 11 for i in range(30)):
                return True
        return False

    doc_rows, benchmark_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    actual = collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, doc_rows),
            create_benchmark_df(spark, benchmark_rows),
        ),
        "doc_id",
        "overlaps.item_id",
    )
    assert actual == [
        (n, [m for m, item in enumerate(items) if has_overlap(text, item)])
        for n, text in enumerate(texts)
    ]
    assert 5 < sum(bool(item_ids) for _, item_ids in actual) < 55


def test_edge_case_rows_are_checked_independently(spark):
    item = generate_text(20, 1)
    short_item = generate_text(7, 2)
    tiny_item = generate_text(3, 3)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, item), (1, item), (None, short_item), (2, tiny_item), (3, None), (4, "")],
    )
    split_item_rows = (22, " ".join(item.split()[:10])), (
        23,
        " ".join(item.split()[10:]),
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, tiny_item),
        (21, replace_words(short_item, [6])),
        *split_item_rows,
    ]
    reformatted_item = " -\n".join(f"«{word.upper()}»," for word in item.split())
    contaminated_rows = [
        (20, reformatted_item),
        (None, item),
        *[(30, f"so {short_item}")] * 2,
        (31, f"{generate_text(200_000, 4)} {item}"),
    ]
    assert collect_sorted_rows(
        drop_contaminated(
            create_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
        )
    ) == [row + CONFLICTING_COLUMNS for row in clean_rows]


def test_empty_inputs_have_no_contamination(spark):
    rows = [(1, generate_text(20, 1))]
    assert collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, [])]
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
