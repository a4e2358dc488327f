"""Near-duplicate detection for embeddings using p-stable locality-sensitive hashing (LSH).

See Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).
For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets vectors by a few
shifted and floored Gaussian projections, and candidates in the same bucket are verified by exact cosine similarity. A
pair is counted only in the first table where it collides, so the list of pairs is never materialized.

Large buckets are compared in tiles. Before that, vectors within half the threshold angle of a pivot are grouped into
a ball. By the triangle inequality they form a clique, so large duplicate groups need no pairwise comparison.
"""

import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from hourledger.llm.batches import Batches, Columns, map_batches, map_groups
from hourledger.llm.linking import (
    find_component_roots,
    local_connected_components,
    with_component_id,
)
from hourledger.llm.words import mix64
from hourledger.operators.joins import bloom_prefilter
from hourledger.session import materialize, materialize_with_cleanup

# Cell width as a multiple of the radius, close to the optimum reported in the paper.
CELL_WIDTH_RATIO = 4
# Buckets are sized so that a vector collides with about this many unrelated vectors per table.
TARGET_RANDOM_COLLISIONS = 0.25
_HASH_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Tables:
    """LSH hash functions: ``count`` tables with ``projections`` projections each, floored to cells of ``width``."""

    count: int
    projections: int
    width: float
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, num_vectors: int, seed: int
    ) -> "Tables":
        """Size the tables for ``num_vectors`` so that a pair at the threshold is found with probability ``recall``."""
        radius = math.sqrt(2 - 2 * threshold)
        width = CELL_WIDTH_RATIO * radius
        projections = math.ceil(
            math.log(
                TARGET_RANDOM_COLLISIONS / max(num_vectors, 1),
                _collision_probability(width / math.sqrt(2)),
            )
        )
        count = math.ceil(
            math.log(
                1 - recall, 1 - _collision_probability(CELL_WIDTH_RATIO) ** projections
            )
        )
        return cls(count, projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector in each table.

        Both operands are quantized to binary fractions, which makes the dot products exact regardless of machine or
        summation order. All tasks therefore agree on the first table in which a pair collides.
        """
        dimension = unit_vectors.shape[1]
        num_hashes = self.count * self.projections
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            directions = _quantize(rng.normal(size=(dimension, num_hashes)))
            multipliers = rng.integers(0, 1 << 63, num_hashes) | 1
            self._drawn[dimension] = directions, rng.random(num_hashes), multipliers
        directions, shifts, multipliers = self._drawn[dimension]
        cells = np.floor(
            _quantize(unit_vectors) @ directions / self.width + shifts
        ).astype(np.int64)
        return mix64(
            (cells * multipliers)
            .reshape(len(unit_vectors), self.count, -1)
            .sum(axis=2)
            .view(np.uint64)
        ).view(np.int64)


def cluster_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.995,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept`` for each row.

    Two ``embedding`` values are linked if their double-precision cosine similarity is at least ``threshold`` and they
    match on the ``within`` column. A pair at the threshold is found with probability ``recall``, closer pairs with
    higher probability, and pairs below it never. Each task holds two blocks of about ``tile_size`` vectors at a time.

    Null, empty, zero and non-finite vectors get no links, nor do rows where ``within`` is null. Vectors of different
    dimensions are never compared. Rows with the same id are deduplicated to their minimum valid vector and all get
    its result. Rows with a null id are kept, with a null component. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and tile_size > 0):
        raise ValueError(
            "threshold and recall must be between 0 and 1, and tile_size must be positive"
        )
    scope = col(within) if within else lit(0)
    df = embeddings.select(
        col("vec_id").cast("bigint"), scope.alias("scope"), "embedding"
    )

    def build_clusters() -> DataFrame:
        vectors = _get_valid_vectors(df)
        max_scope_size = vectors.groupBy("scope").count().agg(F.max("count")).first()[0]
        tables = Tables.for_recall(threshold, recall, max_scope_size or 0, seed)
        members = _find_candidate_buckets(vectors, tables)
        balls = _assign_balls(
            members.filter(col("size") > tile_size / 16), vectors, threshold
        )
        tiles = _assign_tiles(members, balls, tile_size).join(
            vectors.drop("scope"), "vec_id"
        )
        schema = "node bigint, root bigint, n_links bigint"
        matches = materialize(
            map_groups(
                tiles,
                "tile",
                lambda *tile: _verify_tile_pairs(*tile, tables, threshold),
                schema,
            )
        )
        ball_sizes = materialize(balls.groupBy("ball").count())
        ball_degrees = balls.join(ball_sizes, "ball").selectExpr(
            "vec_id AS node", "count - 1 AS n_links"
        )
        degrees = (
            matches.drop("root")
            .union(ball_degrees)
            .groupBy("node")
            .agg(F.sum("n_links"))
            .toDF("vec_id", "n_links")
        )
        link_counts = (
            df.select("vec_id").join(degrees, "vec_id", "left").fillna({"n_links": 0})
        )
        return with_component_id(
            link_counts,
            "vec_id",
            find_component_roots(matches.select("node", "root").union(balls)),
        )

    return materialize_with_cleanup(embeddings.sparkSession, build_clusters)


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid vector per id. Only vectors with the same ``scope`` may be compared."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = df.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    deduped = (
        valid.groupBy("vec_id")
        .agg(F.min(struct("scope", "embedding")).alias("own"))
        .select("vec_id", "own.*")
    )
    return materialize(
        deduped.withColumn("scope", xxhash64("scope", size("embedding")))
    )


def _find_candidate_buckets(vectors: DataFrame, tables: Tables) -> DataFrame:
    """Return the members of each non-singleton ``bucket``, with its ``table``, ``size`` and a random ``pivot``."""

    def hash_vectors(batches: Batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                lengths = chunk["embedding"].value_lengths().to_numpy()
                for length in set(lengths.tolist()):
                    same_length = chunk.filter(lengths == length)
                    buckets = tables.buckets(
                        _normalize_vectors(same_length["embedding"])[0].reshape(
                            -1, length
                        )
                    )
                    yield [same_length["vec_id"], same_length["scope"], list(buckets)]

    hashed = materialize(
        map_batches(
            vectors, hash_vectors, "vec_id bigint, scope bigint, cells array<bigint>"
        )
    )
    members = hashed.select(
        "vec_id", "scope", posexplode("cells").alias("table", "cell")
    )
    members = members.select(
        xxhash64("scope", "table", "cell").alias("bucket"), "table", "vec_id"
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), _pick_by_hash("vec_id").alias("pivot")
    )
    candidate_buckets = materialize(buckets.filter("size > 1"))
    return materialize(
        bloom_prefilter(members, candidate_buckets, ["bucket"]).join(
            candidate_buckets, "bucket"
        )
    )


def _pick_by_hash(column: str) -> Column:
    """Pick a pseudorandom value by minimum hash, so that overlapping groups agree as often as possible."""
    return min_by(column, xxhash64(column))


def _assign_balls(
    large_bucket_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``vec_id`` and ``ball`` for vectors within half the threshold angle of one of their bucket pivots."""
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def filter_near_pivot(batches: Batches):
        for batch in batches:
            (values, offsets), (pivot_values, _) = _normalize_vectors(
                batch["embedding"]
            ), _normalize_vectors(batch["centre"])
            near_pivot = batch.filter(
                np.add.reduceat(values * pivot_values, offsets[:-1]) >= min_cosine
            )
            yield [near_pivot["vec_id"], near_pivot["pivot"]]

    candidates = (
        large_bucket_members.select("vec_id", "pivot")
        .distinct()
        .join(vectors, "vec_id")
    )
    candidates = candidates.join(
        vectors.selectExpr("vec_id AS pivot", "scope", "embedding AS centre"),
        ["pivot", "scope"],
    )
    near_pivot = map_batches(
        candidates, filter_near_pivot, "vec_id bigint, pivot bigint"
    )
    return materialize(
        near_pivot.groupBy("vec_id").agg(_pick_by_hash("pivot").alias("ball"))
    )


def _assign_tiles(members: DataFrame, balls: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each member to every ``tile`` (a pair of blocks in the same bucket) that includes its block.

    Members are grouped by ball (the ``party`` column), with one more group for those without a ball, and each group
    is split into its own blocks. Pairs of blocks from the same ball are skipped.
    """
    assigned = members.join(balls, "vec_id", "left").select(
        "bucket", "table", "vec_id", struct("ball").alias("party")
    )
    assigned = materialize(assigned)
    groups = materialize(
        assigned.groupBy("bucket", "party").agg(
            ceil(F.count("*") / tile_size).alias("blocks")
        )
    )
    other_groups = groups.toDF("bucket", "rival", "rival_blocks")
    needs_check = isnull("party.ball") | (col("party") != col("rival"))
    group_pairs = materialize(groups.join(other_groups, "bucket").filter(needs_check))
    replicated = assigned.join(group_pairs, ["bucket", "party"])
    replicated = replicated.withColumn(
        "rival_block", explode(sequence(lit(0), col("rival_blocks") - 1))
    )

    def block_key(group_col: str, block_index: Column) -> Column:
        return xxhash64(block_index, isnull(f"{group_col}.ball"), group_col)

    block = block_key("party", pmod(xxhash64("vec_id"), "blocks"))
    other_block = block_key("rival", col("rival_block"))
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    side_flags = (block <= other_block).alias("left"), (block >= other_block).alias(
        "right"
    )
    return replicated.select(tile.alias("tile"), "table", "vec_id", *side_flags)


def _verify_tile_pairs(
    batch: pa.RecordBatch, tile_offsets: list[int], tables: Tables, threshold: float
) -> Columns:
    """Verify candidate pairs and return each linked vector's id, component root and degree within its tile."""
    values, offsets = _normalize_vectors(batch["embedding"])
    ids, table_indices, is_left, is_right = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("vec_id", "table", "left", "right")
    )
    results = [np.zeros((3, 0), np.int64)]
    for start, end in pairwise(tile_offsets):
        unit_vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        left_indices = is_left[start:end].nonzero()[0]
        right_indices = is_right[start:end].nonzero()[0]
        rows, columns = (
            unit_vectors[left_indices] @ unit_vectors[right_indices].T >= threshold
        ).nonzero()
        left = left_indices[rows]
        right = right_indices[columns]
        if is_left[start] and is_right[start]:
            left, right = left[left < right], right[left < right]
        if len(left):
            for earlier_buckets in tables.buckets(unit_vectors).T[
                : table_indices[start]
            ]:
                no_collision = earlier_buckets[left] != earlier_buckets[right]
                left = left[no_collision]
                right = right[no_collision]
                if not len(left):
                    break
            else:
                left = ids[start + left]
                right = ids[start + right]
                _, degrees = np.unique(
                    np.concatenate([left, right]), return_counts=True
                )
                results.append(
                    np.stack([*local_connected_components(left, right), degrees])
                )
    return list(np.hstack(results))


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened L2-normalized vectors and their offsets. Values are prescaled so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    values = vectors.flatten().to_numpy().astype(float)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return (
        values
        / np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths),
        offsets,
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values * (1 << 20)) / (1 << 20)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide under one projection; ``ratio`` is cell width over distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-ratio * ratio / 2)
    )
