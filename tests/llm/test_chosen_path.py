"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from hourledger.llm import queries
from hourledger.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hourledger.llm.equivalent_sql import DOCUMENT_CLASSES
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    compute_component_ids,
    generate_text,
)


def brute_force_deduplicate(
    texts: list[str | None], shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component_ids = compute_component_ids(range(len(texts)), edges)
    return [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def test_matches_pairs_at_jaccard_threshold_but_not_below(spark):
    texts = []
    for seed in range(150):
        words = generate_text(104, seed).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    long_text = generate_text(150_000, 999)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É b",
        "é b",
        long_text,
        replace_words(long_text, range(0, 150_000, 200)),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    ) == brute_force_deduplicate(texts)


@pytest.mark.parametrize("max_depth", [1, 2])
def test_dense_clusters_and_chains_match_brute_force_when_nodes_overflow(
    spark, configure, max_depth
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if max_depth == 1 else "10m"}
    )
    rng = random.Random(5)
    base_text = generate_text(200, 1)
    texts = [base_text] * 30 + [
        replace_words(base_text, rng.sample(range(200), 1 + n % 7), f"v{n}")
        for n in range(160)
    ]
    texts += [
        replace_words(generate_text(200, 2), range(0, 12 * step, 6))
        for step in range(16)
    ]
    texts += [f"{generate_text(40, 3)} {generate_text(25, 100 + n)}" for n in range(60)]
    rng.shuffle(texts)
    # Use a very high recall: hundreds of pairs are near the threshold and all must be found.
    config = ChosenPathConfig(recall=0.99999, leaf_size=4, max_depth=max_depth)
    assert collect_sorted_rows(
        cluster_near_duplicates(create_documents_df(spark, enumerate(texts)), config)
    ) == brute_force_deduplicate(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(100, 1)
    rows = [
        (3, replace_words(text, [50])),
        (2, text),
        (2, text),
        (2, "short"),
        (None, text),
        (4, None),
        (5, None),
        (6, ""),
    ]
    actual = collect_sorted_rows(drop_near_duplicates(create_documents_df(spark, rows)))
    assert actual == [
        row + CONFLICTING_COLUMNS
        for row in [(None, text), (2, text), (4, None), (5, None), (6, "")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_config_scales_trees_with_recall_and_rejects_low_threshold():
    assert (
        ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
        < ChosenPathConfig(recall=0.99999).trees
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(threshold=0.2)


def test_document_classes_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert assert_matches_sql(
        queries.document_classes(spark, data_dir), DOCUMENT_CLASSES, data_dir
    )
