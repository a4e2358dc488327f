"""Test embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np

from hourledger.llm import queries
from hourledger.llm.equivalent_sql import EMBEDDING_CLASSES
from hourledger.llm.linking import local_connected_components
from hourledger.llm.vector_dedup import cluster_near_duplicate_vectors
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.made_up import compute_component_ids, add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a vector with the given cosine similarity to ``vector`` and a random direction and magnitude."""
    unit = vector / np.linalg.norm(vector)
    ortho = rng.normal(size=len(vector))
    ortho -= unit * (ortho @ unit)
    return (
        cosine * unit + math.sqrt(1 - cosine**2) * ortho / np.linalg.norm(ortho)
    ) * rng.uniform(0.1, 10)


def test_edges_are_counted_once_across_hash_tables_tiles_and_balls(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    vectors = [centre] * 40 + [
        generate_vector_with_similarity(centre, rng.uniform(0.9, 1), rng)
        for _ in range(120)
    ]
    vectors = rng.permutation([*vectors, *rng.normal(size=(60, 16))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    roots = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = spark.createDataFrame(
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = cluster_near_duplicate_vectors(
        embeddings_df, recall=1 - 1e-7, tile_size=24
    )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng, rows = np.random.default_rng(2), []
    for n, vector in enumerate(rng.normal(size=(600, 64))):
        neighbour = generate_vector_with_similarity(
            vector, 0.93 + (1e-9 if n < 400 else -1e-9), rng
        )
        rows += [(2 * n, vector.tolist(), 0), (2 * n + 1, neighbour.tolist(), 0)]
    matches = (
        cluster_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
        .filter("n_links > 0")
        .collect()
    )
    assert len(matches) >= 0.98 * 800 and all(
        row.vec_id < 800 and row.n_links == 1 for row in matches
    )


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
        (None, [1.0, 2.0], 1),
    ]
    result_df = cluster_near_duplicate_vectors(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), within="label"
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *singletons,
        (30, 1, 30, True),
        *[(31, 1, 30, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect()
        == []
    )


def test_embedding_classes_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 32))
    rows = [
        (
            n,
            generate_vector_with_similarity(centres[n % 20], 0.995, rng).tolist(),
            n % 3,
        )
        for n in range(150)
    ]
    spark.createDataFrame(rows, SCHEMA.replace("double", "float")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert assert_matches_sql(
        queries.embedding_classes(spark, str(tmp_path)),
        EMBEDDING_CLASSES,
        str(tmp_path),
    )


def test_local_connected_components_are_labelled_by_min_node_id():
    src, dst = np.random.default_rng(4).integers(-400, 400, (2, 500))
    nodes, roots = local_connected_components(src, dst)
    assert dict(zip(nodes, roots)) == compute_component_ids(nodes, zip(src, dst))
