"""Exact similarity joins that prune candidates to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    length,
    levenshtein,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    substr,
    transform,
    unhex,
    xxhash64,
)

from hourledger.operators.constraints import filter_duplicate_candidates
from hourledger.operators.joins import lookup_join
from hourledger.operators.ordering import top_per_group
from hourledger.session import materialize

# A member's groups are paired in blocks of about this size, to bound the number of pairs per join key.
GROUPS_PER_BLOCK = 256


def _delete_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position`` from ``text``. Position 0 leaves it unchanged."""
    return concat(F.left(text, position - 1), substr(text, position + 1))


def find_single_edit_edges(texts: DataFrame, column: str) -> DataFrame:
    """Return edges (``text``, ``other``) with the same connected components as the single-edit graph of the texts.

    Two distinct texts are one edit apart if they match the same pattern, where one wildcard (``gap``) matches zero or
    one character. Linking each text to its pattern's minimum id connects them without enumerating all pairs.

    Patterns are keyed by running hashes of the prefix and suffix around the wildcard, so the cost is linear in
    text length. Edges are verified against the original texts to rule out hash collisions.
    """
    candidates = _filter_by_shared_half(texts.select(col(column).alias("text")))
    nodes = materialize(candidates.withColumn("id", unhex(sha2("text", 256))))
    terminated_chars = split(concat("text", lit("$")), "")
    characters = nodes.select(
        "id", posexplode(terminated_chars).alias("gap", "character")
    )
    window = Window.partitionBy("id").orderBy("gap")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    characters = characters.withColumn(
        "rest", F.max("gap").over(full_window) - col("gap")
    )
    left_hash = xxhash64("gap", "character")
    right_hash = xxhash64("rest", "character")

    def xor_preceding(char_hash: Column) -> Column:
        return (
            bit_xor(char_hash)
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .bitwiseXOR(char_hash)
        )

    suffix_hash = (
        bit_xor(right_hash).over(full_window).bitwiseXOR(xor_preceding(right_hash))
    )
    suffix_hashes = array(suffix_hash, suffix_hash.bitwiseXOR(right_hash)).alias(
        "tails"
    )
    pattern_keys = ["gap", "after", "head", "tail"]
    patterns = materialize(
        characters.select(
            "id", "gap", "rest", xor_preceding(left_hash).alias("head"), suffix_hashes
        )
        .selectExpr("*", "posexplode(tails) AS (width, tail)")
        .selectExpr("id", "gap", "rest - width AS after", "head", "tail")
        .filter("after >= 0")
    )
    min_ids = patterns.groupBy(*pattern_keys).agg(
        F.min("id").alias("other_id"), count("*").alias("texts")
    )
    edges = lookup_join(
        patterns, materialize(min_ids.filter("texts > 1")), pattern_keys
    ).filter("id != other_id")
    edges = materialize(
        edges.groupBy("id", "other_id").agg(F.min(struct("gap", "after")).alias("at"))
    )
    edges = lookup_join(
        lookup_join(edges, nodes, ["id"]),
        nodes.toDF("other", "other_id"),
        ["other_id"],
        probe=edges,
    )
    is_match = "left(text, at.gap) = left(other, at.gap) AND right(text, at.after) = right(other, at.after)"
    return edges.filter(is_match).select("text", "other")


def _filter_by_shared_half(texts: DataFrame) -> DataFrame:
    """Prefilter to texts that could have an edge: a single edit leaves one half of the shorter text unchanged.

    Each text generates twice as many patterns as it has characters, so this saves the most on very long values.
    """
    halves = texts.selectExpr(
        "text", "explode(array(length(text), length(text) - 1)) AS shorter"
    ).selectExpr(
        "*",
        "posexplode(array(left(text, shorter div 2), right(text, shorter div 2))) AS (side, half)",
    )
    return (
        filter_duplicate_candidates(halves, ["shorter", "side", "half"])
        .select("text")
        .distinct()
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct pairs of short texts with equal ``on`` keys and an edit distance (``edits``) <= ``max_edits``.

    Uses symmetric deletion: matching texts become equal after deleting up to ``max_edits`` characters from each.
    Joining on these variants avoids a Cartesian product when many rows share a value of ``on``.
    """

    def explode_variants(
        df: DataFrame, text: str, other_df: DataFrame, other_text: str
    ) -> DataFrame:
        max_length = other_df.agg(F.max(length(other_text))).scalar() + max_edits
        variants = array(text)
        for _ in range(max_edits):
            variants = array_distinct(flatten(transform(variants, _deletion_variants)))
        candidates = df.filter(length(text) <= max_length).select(*on, text).distinct()
        return candidates.withColumn("_form", explode(variants))

    # Force a sort-merge join: Spark's size estimates ignore the exploded variants, so a broadcast is unsafe.
    return (
        explode_variants(left, left_col, right, right_col)
        .join(
            explode_variants(right, right_col, left, left_col).hint("merge"),
            [*on, "_form"],
        )
        .select(
            *on,
            left_col,
            right_col,
            levenshtein(left_col, right_col, max_edits).alias("edits"),
        )
        .filter(col("edits") >= 0)
        .distinct()
    )


def _deletion_variants(text: Column) -> Column:
    return transform(
        sequence(lit(0), length(text)), lambda position: _delete_char_at(text, position)
    )


def find_overlapping_sets(
    members: DataFrame, group_col: str, member_col: str, min_overlap: int
) -> DataFrame:
    """Return pairs of groups (``first`` < ``second``) with at least ``min_overlap`` members in common.

    ``members`` must have one row per group and member. The result includes ``shared`` and ``combined``, the sizes
    of the intersection and the union.

    Uses prefix filtering. Each group's prefix excludes its ``min_overlap - 1`` most frequent members; a qualifying
    pair must still share a member in both prefixes. A member of every group therefore generates no candidate
    pairs and is only looked up during verification. To limit skew from other frequent members, their groups
    are split into blocks, and each pair of blocks gets its own join key.
    """
    members = materialize(
        members.select(col(group_col).alias("group"), col(member_col).alias("member"))
    )
    frequencies = lookup_join(members, members.groupBy("member").count(), ["member"])
    most_frequent = top_per_group(
        frequencies, "_place", ["group"], [desc("count"), "member"], min_overlap - 1
    )
    groups = materialize(
        members.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_overlap)
        .join(
            most_frequent.groupBy("group").agg(collect_list("member").alias("held")),
            "group",
            "left",
        )
        .withColumn("held", coalesce("held", array()))
    )

    def rename_for_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"group": side, "size": f"{side}_size", "held": f"{side}_held"}
        )

    prefix_members = members.join(groups, "group").filter(
        ~array_contains("held", col("member"))
    )
    candidates = (
        pairs_by_member(materialize(prefix_members.select("group", "member")))
        .groupBy("first", "second")
        .agg(count("*").alias("offered_by_both"))
        .join(rename_for_side(groups, "first"), "first")
        .join(rename_for_side(groups, "second"), "second")
        .withColumn("member", explode_outer(array_union("first_held", "second_held")))
    )
    for side in ("first", "second"):
        membership = rename_for_side(members, side).withColumn(f"in_{side}", lit(True))
        candidates = candidates.join(membership, [side, "member"], "left")
    overlap = F.max("offered_by_both") + count_if(col("in_first") & col("in_second"))
    union_size = F.max(col("first_size") + col("second_size")) - overlap
    pairs = candidates.groupBy("first", "second").agg(
        overlap.alias("shared"), union_size.alias("combined")
    )
    return pairs.filter(col("shared") >= min_overlap)


def pairs_by_member(members: DataFrame) -> DataFrame:
    """Return one row per group pair (``first``, ``second``) and shared member, distributed evenly across tasks."""
    block_counts = members.groupBy("member").agg(
        ceil(count("*") / GROUPS_PER_BLOCK).alias("blocks")
    )
    blocked = lookup_join(members, block_counts, ["member"])
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["member", "first_block", "second_block"]

    def replicate(side: str, other_side: str) -> DataFrame:
        # An explicit partition count stops AQE from coalescing partitions based on the small input size.
        return blocked.select(
            "member",
            col("group").alias(side),
            pmod(xxhash64("group"), "blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"{other_side}_block"),
        ).repartition(num_partitions, *keys)

    return (
        replicate("first", "second")
        .join(replicate("second", "first").hint("merge"), keys)
        .filter("first < second")
    )
