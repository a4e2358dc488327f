"""Tests for the document quality filter."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, when

from hourledger.llm import queries
from hourledger.llm.quality import (
    drop_low_quality,
    fit_weights,
    score_quality,
    extract_text_features,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
# The low-quality documents are synthetic spam.
HIGH_QUALITY_DOCS = [(n, generate_text(60 + n, n)) for n in range(30)]
LOW_QUALITY_DOCS = [(100 + n, f"BUY!! NOW!! {n} " * 20) for n in range(10)]


def create_labels_df(spark, *extra_rows):
    return spark.createDataFrame(
        [
            *(
                (n, int(n < 100))
                for n, _ in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
                if n % 2
            ),
            *extra_rows,
        ],
        LABEL_SCHEMA,
    )


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    data_dir = samples / "sf0.01"
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    scored_rows = queries.quality_scores(spark, str(data_dir)).collect()
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    text_only_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    text_only_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == sorted(
        scored_rows
    )


def test_learns_full_ranking_from_adjacent_pairwise_preferences(spark):
    features_df = extract_text_features(
        create_documents_df(
            spark, [(n, generate_text(100, 0) + " $$$" * 5 * n) for n in range(12)]
        )
    )
    preferences_df = spark.createDataFrame(
        [*((n, n + 1) for n in range(11)), (3, 77), (None, 1)], "winner int, loser int"
    )
    weights = fit_weights(features_df, preferences_df)
    scores = [
        np.dot(feature_vector, weights)
        for _, feature_vector in collect_sorted_rows(features_df, "doc_id", "features")
    ]
    assert all(np.diff(scores) < 0)


def test_rejects_requested_fraction_of_corpus(spark):
    assert (
        score_quality(
            create_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
            create_labels_df(spark),
            0.5,
        )
        .filter("predicted = 0")
        .count()
        == 20
    )


def test_drops_low_quality_rows_and_preserves_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    high_quality_rows = [
        *HIGH_QUALITY_DOCS,
        HIGH_QUALITY_DOCS[0],
        (None, HIGH_QUALITY_DOCS[1][1]),
    ]
    filtered_df = drop_low_quality(
        create_documents_df(
            spark,
            [
                *high_quality_rows,
                *LOW_QUALITY_DOCS,
                (0, LOW_QUALITY_DOCS[0][1]),
                (None, LOW_QUALITY_DOCS[0][1]),
            ],
        ),
        create_labels_df(spark),
    )
    assert sorted(map(tuple, filtered_df.collect()), key=str) == sorted(
        (row + CONFLICTING_COLUMNS for row in high_quality_rows), key=str
    )


def test_scores_all_documents_with_edge_case_texts_and_labels(spark):
    rows = [
        *HIGH_QUALITY_DOCS,
        *LOW_QUALITY_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 200),
        (300, generate_text(200_000, 1)),
    ]
    labels_df = create_labels_df(spark, (None, 1), (2, None), (4, 0), (4, 1), (999, 0))
    scores = dict(
        collect_sorted_rows(
            score_quality(create_documents_df(spark, rows), labels_df),
            "doc_id",
            "score",
        )
    )
    assert scores.keys() == dict(rows).keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[200] == scores[201]


def test_single_class_labels_reject_no_documents(spark):
    labels_df = spark.createDataFrame([(0, 1)], LABEL_SCHEMA)
    assert set(
        collect_sorted_rows(
            score_quality(
                create_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS),
                labels_df,
            ),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}
    assert score_quality(create_documents_df(spark, []), labels_df).collect() == []
