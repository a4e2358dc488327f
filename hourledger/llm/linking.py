"""Connected component helpers that turn edges between ids into duplicate clusters."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from hourledger.llm.batches import Batches, Columns, map_batches
from hourledger.operators.components import connected_components

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1 << 20


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list, and the smallest node in each one's component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return nodes, nodes[roots]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the materialized ``edges`` to its ``root``, the smallest id in its component.

    Tasks first contract each million edges into star graphs, so the distributed algorithm needs few iterations.
    """

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if sum(chunk.shape[1] for chunk in buffer) >= EDGES_PER_TASK:
                yield local_connected_components(*np.hstack(buffer))
                buffer = []
        if buffer:
            yield local_connected_components(*np.hstack(buffer))

    n_partitions = edges.count() // EDGES_PER_TASK + 1
    return connected_components(
        map_batches(edges.coalesce(n_partitions), contract_edges, EDGE_SCHEMA),
        "node",
        "root",
    )


def with_component_id(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` (the root of ``id_col``, or the id itself) and ``kept`` (whether it equals the id)."""
    component_id = coalesce("root", id_col)
    return df.join(roots, col(id_col) == col("node"), "left").select(
        *df.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(col(id_col)).alias("kept"),
    )
