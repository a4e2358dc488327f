"""Near-duplicate document detection using a Chosen Path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each distinct shingle set
gets a MinHash sketch. A tree node samples a few sketch positions and partitions its documents into child nodes by the
tokens at those positions. It does so twice, so that a similar pair shares one child on average while dissimilar pairs
separate quickly. Small nodes are compared exhaustively. Enough independent trees are built, in parallel and level by
level, to reach the target recall.

A large cluster of near-duplicates never splits, so an oversized node is first compared in chunks, which connects such
a cluster at linear cost. If only a few documents remain outside the node's largest cluster, they are compared with all
the others and the node is complete; otherwise it branches again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from hourledger.llm.batches import Columns, map_groups, map_texts, text_slices
from hourledger.llm.documents import pack_documents, sanitized_text
from hourledger.llm.linking import (
    EDGE_SCHEMA,
    find_component_roots,
    local_connected_components,
    with_component_id,
)
from hourledger.llm.words import Words, span_hashes
from hourledger.operators.joins import lookup_join, bloom_prefilter, bloom_anti_join
from hourledger.session import materialize, materialize_with_cleanup

SKETCH_TOKENS = 128
BRANCHING_FACTOR = 2
# Long documents carry more weight in a node's size, which bounds the amount of text in a leaf.
SHINGLES_PER_WEIGHT = 512
# An oversized node stops branching once the documents outside its largest cluster fit in this many leaves.
OUTSIDER_LEAVES = 2
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity join settings. Documents match if their shingle sets' Jaccard similarity is at least ``threshold``.

    ``recall`` is the probability of finding a pair that is exactly at the threshold and stays in oversized nodes down
    to ``max_depth``, where nodes are compared exhaustively regardless of size. That is the worst case: with the
    default 14 trees, a pair at the threshold whose first nodes are small is missed about once in 100,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_size: int = 1024
    max_depth: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0.5 <= self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be at least 0.5 and below 1, and recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size - 1, self.max_depth) < 1:
            raise ValueError(
                "shingle_words and max_depth must be at least 1, and leaf_size at least 2"
            )

    @property
    def tokens_per_step(self) -> int:
        """The most tokens a split can sample while a pair at the threshold still shares one child on average."""
        return min(
            math.floor(math.log(1 / BRANCHING_FACTOR, self.threshold)),
            SKETCH_TOKENS // 8,
        )

    @property
    def trees(self) -> int:
        """The minimum number of trees to reach ``recall``, averaged over outcomes of the sketch they all share."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        pmf = np.array([math.comb(SKETCH_TOKENS, k) for k in match_counts], float)
        pmf *= self.threshold**match_counts * (1 - self.threshold) ** match_counts[::-1]
        collision_prob, survival_prob = (
            match_counts / SKETCH_TOKENS
        ) ** self.tokens_per_step, 1.0
        for _ in range(self.max_depth):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** BRANCHING_FACTOR
        return next(
            n_trees
            for n_trees in count(1)
            if pmf @ (1 - survival_prob) ** n_trees <= 1 - self.recall
        )

    @property
    def least_common_tokens(self) -> float:
        """The minimum matching tokens for a candidate. A pair at the threshold has fewer about once in 100,000."""
        expected = SKETCH_TOKENS * self.threshold
        return expected - 4.5 * math.sqrt(expected * (1 - self.threshold)) - 1


def cluster_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than a shingle
    forms a single shingle. Every match is verified on the full sets of 64-bit shingle hashes.

    Null or blank texts have no shingles and no matches, and long texts are not truncated. Rows with a duplicate id
    each get a result, and the id can match through any of their texts. Rows with a null id are kept, with a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("doc_id", "text").alias("key"), "text"
    )
    texts = texts.withColumn("text", sanitized_text())
    schema = (
        "doc_id bigint, key bigint, n_shingles bigint, set_digest binary, sketch binary"
    )

    def assign_clusters() -> DataFrame:
        sketches = materialize(
            map_texts(texts, lambda batch: _compute_sketches(batch, config), schema)
        )
        roots = _find_clusters(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), texts, config
        )
        return with_component_id(
            sketches.select("doc_id", "n_shingles"), "doc_id", roots
        )

    return materialize_with_cleanup(docs.sparkSession, assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, choosing the smallest id and then the longest text.

    All columns are preserved, and rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(docs, config).filter(col("doc_id").isNotNull())
    id_stats = clusters.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))
    packed = pack_documents(docs).select("row.*", "document")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    result = bloom_anti_join(packed, affected_ids.select("doc_id"), ["doc_id"])
    if not duplicate_ids.isEmpty():
        window = Window.partitionBy("doc_id").orderBy(
            octet_length("document.text").desc(), "text_hash"
        )
        duplicates = bloom_prefilter(packed, duplicate_ids, ["doc_id"]).join(
            duplicate_ids, "doc_id"
        )
        result = result.unionByName(
            duplicates.withColumn("n", row_number().over(window))
            .filter("n = 1")
            .drop("n")
        )
    return result.select("document.*")


def _find_clusters(
    sketches: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the root of each matched id. Identical sets are linked up front, and only the first enters the trees."""
    weight = least(
        ceil(col("n_shingles") / SHINGLES_PER_WEIGHT),
        lit(math.ceil(config.leaf_size / 8)),
    )
    first_doc = F.min(struct("doc_id", "key", weight.alias("weight"), "sketch")).alias(
        "first"
    )
    sets = sketches.groupBy("set_digest").agg(first_doc, F.count("*").alias("copies"))
    sets = materialize(sets.select("set_digest", "copies", "first.*"))
    set_roots = sets.filter("copies > 1").select(
        "set_digest", col("doc_id").alias("root")
    )
    duplicates = lookup_join(
        sketches.select("set_digest", col("doc_id").alias("node")),
        set_roots,
        ["set_digest"],
    )
    edges = materialize(duplicates.select("node", "root"))

    frontier = sets.withColumn("path", explode(sequence(lit(1), lit(config.trees))))
    pending_leaves = None
    for depth in count(1):
        members = _build_child_nodes(frontier, config)
        leaves = members.select(
            "path", "key", col("key").alias("class"), _chunk_id(config).alias("part")
        )
        if pending_leaves is None:
            sets = _with_texts(sets, texts, members.select("key"))
        else:
            leaves = leaves.unionByName(pending_leaves)
        edges = find_component_roots(
            edges.unionByName(_find_leaf_edges(leaves, sets, depth, config))
        )
        oversized = members.filter(col("size") > config.leaf_size)
        if oversized.isEmpty():
            return edges
        clustered = with_component_id(oversized.join(sets, "key"), "doc_id", edges)
        pending_leaves, branches = _split_leaves_and_branches(
            clustered, depth == config.max_depth, config
        )
        frontier = branches.join(sets, "key")


def _with_texts(sets: DataFrame, texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Join texts to the sets in ``keys``. No other document can match, so the corpus is not scanned again."""
    sets, texts = (
        bloom_prefilter(df, keys, ["key"])
        for df in (sets, texts.toDF("text_of", "key", "text"))
    )
    joined = sets.join(keys, "key", "left_semi").join(
        texts.dropDuplicates(["key", "text_of"]), "key"
    )
    return materialize(
        joined.filter("text_of = doc_id").select(
            "key", "doc_id", "weight", "sketch", "text"
        )
    )


def _build_child_nodes(parents: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return ``path``, ``size`` and each member's ``key`` for child nodes with more than one document."""

    def child_path(branch: int) -> Column:
        hashes = (
            xxhash64("path", lit(f"{config.seed} {branch} {i}"))
            for i in range(config.tokens_per_step)
        )
        positions = (
            pmod(hash_col, lit(SKETCH_TOKENS)).cast("int") for hash_col in hashes
        )
        return xxhash64(
            "path",
            lit(branch),
            *(substring("sketch", 2 * pos + 1, 2) for pos in positions),
        )

    members = parents.select(
        explode(array(*map(child_path, range(BRANCHING_FACTOR)))).alias("path"),
        "key",
        "weight",
    )
    nodes = members.groupBy("path").agg(
        F.sum("weight").alias("size"), F.count("*").alias("members")
    )
    shared_nodes = materialize(nodes.filter("members > 1").drop("members"))
    return materialize(
        bloom_prefilter(members.drop("weight"), shared_nodes, ["path"]).join(
            shared_nodes, "path"
        )
    )


def _num_chunks(size_col: str, config: ChosenPathConfig) -> Column:
    """Return a node's chunk count, rounded up to a power of two so that the chunks of similar nodes align."""
    return F.pow(
        2, greatest(ceil(log2(col(size_col) / config.leaf_size)), lit(0))
    ).cast("bigint")


def _chunk_id(config: ChosenPathConfig, size_col: str = "size") -> Column:
    """Return a member's chunk id. Nodes use one of two hash partitionings, each connecting the other's chunks."""
    return pmod(xxhash64("key", pmod("path", lit(2))), _num_chunks(size_col, config))


def _split_leaves_and_branches(
    clustered: DataFrame, at_max_depth: bool, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return leaves covering the unresolved pairs of nodes dominated by one cluster, and the other nodes' members."""
    clustered = materialize(
        clustered.select(
            "path", "key", "size", "weight", col("component_id").alias("class")
        )
    )
    cluster_weights = clustered.groupBy("path", "class").agg(
        F.sum("weight").alias("weight")
    )
    nodes = cluster_weights.groupBy("path").agg(
        F.max(struct("weight", "class"))["class"].alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("outsiders"),
    )
    members = materialize(
        clustered.join(materialize(nodes.filter("outsiders > 0")), "path")
    )
    is_terminal = lit(at_max_depth) | (
        col("outsiders") <= OUTSIDER_LEAVES * config.leaf_size
    )

    def explode_chunks(size_col: str) -> Column:
        return explode(sequence(lit(0), _num_chunks(size_col, config) - 1))

    leaf_members = members.filter(is_terminal).withColumns(
        {"chunk": _chunk_id(config), "rivals": explode_chunks("outsiders")}
    )
    outliers = members.filter(is_terminal & (col("class") != col("largest")))
    outliers = outliers.withColumns(
        {"chunk": explode_chunks("size"), "rivals": _chunk_id(config, "outsiders")}
    )
    leaves = leaf_members.unionByName(outliers).select(
        "path", "key", "class", xxhash64("chunk", "rivals").alias("part")
    )
    return leaves, members.filter(~is_terminal).select("path", "key")


def _find_leaf_edges(
    leaves: DataFrame, sets: DataFrame, depth: int, config: ChosenPathConfig
) -> DataFrame:
    """Return edges connecting all similar pairs in each leaf, prefiltered by sketch and verified on the full sets.

    Most trees find the same candidates. Groups with the same smallest key are merged to avoid shuffling a text
    once per tree. Deeper levels have more nodes, so they merge into more groups to keep the groups equally small.
    """
    salt = xxhash64("part", pmod("path", lit(BRANCHING_FACTOR ** (depth - 1))))
    members = leaves.select(
        xxhash64("path", "part").alias("leaf"), salt.alias("part"), "key", "class"
    )
    members = members.join(sets.select("key", "sketch"), "key")
    candidates = map_groups(
        members,
        "leaf",
        lambda *args: _find_candidate_groups(*args, config),
        "group bigint, key bigint",
    )
    groups = (
        candidates.repartition("key")
        .distinct()
        .join(sets, "key")
        .select("group", "doc_id", "text")
    )
    return materialize(
        map_groups(
            groups,
            "group",
            lambda *args: _verify_candidates(*args, config),
            EDGE_SCHEMA,
        )
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts)
    starts = np.arange(len(words.owners))
    ends = starts + np.minimum(words.counts, shingle_words)[words.owners]
    in_bounds = ends <= words.bounds[1:][words.owners]
    hashes = span_hashes(
        words.hashes(pc.ascii_lower), starts[in_bounds], ends[in_bounds]
    )
    sorted_hashes = map(
        np.sort,
        np.split(hashes, np.searchsorted(starts[in_bounds], words.bounds[1:-1])),
    )
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in sorted_hashes
    ]


def _compute_sketches(batch: pa.RecordBatch, config: ChosenPathConfig) -> Columns:
    """Compute MinHash sketches. Each token is 16 bits of the minimum hash under a random odd multiplier."""
    sets = _hash_shingles(batch["text"], config.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    sketches = np.zeros((len(sets), SKETCH_TOKENS), "<u2")
    for i, multiplier in enumerate(
        np.random.default_rng(config.seed).integers(
            0, 1 << 32, SKETCH_TOKENS, np.uint32
        )
    ):
        sketches[non_empty, i] = np.minimum.reduceat(
            shingles * (multiplier | 1), starts
        )
    digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
    return [
        batch["doc_id"],
        batch["key"],
        sizes,
        digests,
        [sketch.tobytes() for sketch in sketches],
    ]


def _find_candidate_groups(
    batch: pa.RecordBatch, bounds: list[int], config: ChosenPathConfig
) -> Columns:
    """Split each leaf into connected groups of similar sketches, and keep those that span multiple clusters."""
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), "<u2").reshape(
        -1, SKETCH_TOKENS
    )
    keys, cluster_ids, salts = (
        batch[name].to_numpy().tolist() for name in ("key", "class", "part")
    )
    min_matches = config.least_common_tokens
    group_ids = []
    member_keys = []
    for start, end in pairwise(bounds):
        unvisited = np.arange(start, end)
        while len(unvisited) > 1:
            group, unvisited = [unvisited[0]], unvisited[1:]
            for row in group:
                if len(unvisited):
                    is_similar = (sketches[unvisited] == sketches[row]).sum(
                        axis=1
                    ) >= min_matches
                    group += unvisited[is_similar].tolist()
                    unvisited = unvisited[~is_similar]
            if len({cluster_ids[row] for row in group}) > 1:
                group_keys = [keys[row] for row in group]
                group_ids += [min(group_keys) ^ salts[start]] * len(group_keys)
                member_keys += group_keys
    return [group_ids, member_keys]


def _verify_candidates(
    batch: pa.RecordBatch, bounds: list[int], config: ChosenPathConfig
) -> Columns:
    """Verify each group by exact Jaccard similarity, and link each document to the smallest id connected to it."""
    sets = (
        hashes
        for chunk in text_slices([batch])
        for hashes in _hash_shingles(chunk["text"], config.shingle_words)
    )
    ids = batch["doc_id"].to_numpy()
    threshold = Fraction(str(config.threshold))
    edges = []
    for start, end in pairwise(bounds):
        for left, right in _find_similar_pairs(
            [next(sets) for _ in range(start, end)], threshold
        ):
            edges.append(
                np.stack(
                    local_connected_components(ids[start + left], ids[start + right])
                )
            )
    nodes, roots = np.hstack(edges)
    return [nodes[nodes != roots], roots[nodes != roots]]


def _find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of ``sets`` that meet the threshold, counting intersections by blocked 0/1 matrix products."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    row_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    n_cols = np.count_nonzero(doc_freqs > 1)
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for row_start in range(0, len(sets), block_size):
        rows = slice(row_start, row_start + block_size)
        intersection = np.zeros((len(sizes[rows]), len(sets)), np.int64)
        for col_start in range(0, n_cols, block_size):
            in_block = (col_indices >= col_start) & (
                col_indices < col_start + block_size
            )
            block = np.zeros(
                (len(sets), min(block_size, n_cols - col_start)), np.float32
            )
            block[row_indices[in_block], col_indices[in_block] - col_start] = 1
            intersection += (block[rows] @ block.T).astype(np.int64)
        union = sizes[rows, None] + sizes - intersection
        left, right = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        yield left + row_start, right
