"""Benchmark contamination detection in training documents, tolerant of word substitutions.

A spaced seed is a hash of the words selected by a fixed mask, so it is unaffected by substitutions at the positions
the mask ignores (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds, and each hit
is verified against the context words stored with the seed. A fixed-size Bloom filter drops nearly all non-matching
seeds inside the task that computes them.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hourledger.llm.batches import Columns, map_texts
from hourledger.llm.documents import (
    ROW_KEY_DDL,
    select_keyed_texts,
    sanitized_text,
    drop_rejected_rows,
)
from hourledger.llm.words import GOLDEN, Words, mix64
from hourledger.operators.joins import lookup_join
from hourledger.session import materialize, materialize_with_cleanup

# The filter has 2 ** 20 64-bit words, giving a 3% false positive rate at eight million benchmark seeds.
BLOOM_ADDRESS_BITS = 20
_SEEDS_SCHEMA = "seed bigint, context array<int>, position int, n_words int, filter_word int, filter_bits bigint"


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap: ``window`` consecutive words that match a benchmark item with up to ``substitutions``.

    A 1 in ``masks`` selects a word. For every placement of the substitutions, some mask must fit in the window
    without selecting any of them; this is validated, so no overlap is missed. An item too short for an overlap
    matches if it occurs in full and unchanged, provided it is at least as long as the shortest mask.
    """

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError("window must be at most 32 and more than substitutions")
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask must consist of 0 and 1, and begin and end with 1."
            )
        shifted_masks = [
            int(mask[::-1], 2) << i
            for mask in self.masks
            for i in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if all(
                any(shifted_mask >> i & 1 for i in positions)
                for shifted_mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {positions}."
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``overlaps`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. ``overlaps`` lists each item the document overlaps, with the
    zero-based positions of the document's first and last matching words. Words are compared by their letters and
    digits, ignoring case and accents; words with no letters or digits are skipped.

    Null, empty and very short texts never match, and long texts are not truncated. Each row of ``docs`` is checked
    on its own text, even if its id is duplicated or null. Items with the same id, including null, count as one.
    Other columns are ignored. An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    joined = (
        select_keyed_texts(docs)
        .select("row")
        .join(_find_overlaps(docs, benchmark, config), "row", "left")
    )
    overlaps = coalesce("overlaps", array())
    return joined.select(
        "row.doc_id",
        (size(overlaps) > 0).alias("contaminated"),
        size(overlaps).alias("n_items"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    return drop_rejected_rows(docs, _find_overlaps(docs, benchmark, config))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds
) -> DataFrame:
    spark = docs.sparkSession

    def match_seeds() -> DataFrame:
        items = benchmark.select(
            col("item_id").alias("row"), sanitized_text().alias("text")
        )
        schema = (
            f"item_id {items.schema['row'].dataType.simpleString()}, {_SEEDS_SCHEMA}"
        )
        item_seeds = materialize(
            map_texts(items, lambda batch: _extract_seeds(batch, config), schema)
            .drop("position")
            .distinct()
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        doc_seeds = map_texts(
            select_keyed_texts(docs),
            lambda batch: _extract_seeds(batch, config, bloom.value),
            f"{ROW_KEY_DDL}, {_SEEDS_SCHEMA}",
        )
        doc_seeds = materialize(doc_seeds.select("row", "seed", "context", "position"))
        item_seeds = item_seeds.select(
            "item_id", "seed", "n_words", col("context").alias("expected")
        )
        return _verify_seed_hits(lookup_join(doc_seeds, item_seeds, ["seed"]), config)

    return materialize_with_cleanup(spark, match_seeds)


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    word_bits = (
        item_seeds.groupBy("filter_word")
        .agg(bit_or("filter_bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << BLOOM_ADDRESS_BITS, np.int64)
    words[word_bits["filter_word"].to_numpy()] = word_bits["bits"].to_numpy()
    return words


def _verify_seed_hits(hits: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Keep the hits that fall in a window with enough matching words, and aggregate them by ``row``."""
    offsets = range(config.lead + config.window)
    match_mask = expr(
        " + ".join(f"if(context[{i}] = expected[{i}], {1 << i}L, 0L)" for i in offsets)
    )
    min_matches = least("n_words", lit(config.window - config.substitutions))
    windows = (
        col("equal").bitwiseAND((1 << config.window) - 1 << i)
        for i in range(config.lead + 1)
    )
    matches = array_compact(
        array(*(when(bit_count(window) >= min_matches, window) for window in windows))
    )
    verified = hits.withColumn("equal", match_mask).select(
        "row", "item_id", "position", explode(matches).alias("equal")
    )
    lowest_bit = col("equal").bitwiseAND(-col("equal"))
    first, last = (
        col("position") - config.lead + length(F.bin(bits)) - 1
        for bits in (lowest_bit, "equal")
    )
    by_item = verified.groupBy("row", "item_id").agg(
        F.min(first).alias("first_word"), F.max(last).alias("last_word")
    )
    overlap = struct("item_id", "first_word", "last_word")
    return by_item.groupBy("row").agg(
        sort_array(collect_list(overlap)).alias("overlaps")
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(words, "NFKD")), r"[^\pL\pN]+", ""
    )


def _extract_seeds(
    batch: pa.RecordBatch, config: SpacedSeeds, bloom: np.ndarray | None = None
) -> Columns:
    """Extract each text's seeds with the hashes of their context words, filtered by ``bloom`` if given."""
    words = Words(batch["text"])
    hashes = words.hashes(_normalize_words)
    is_word = hashes != xxhash.xxh3_64_intdigest(b"")
    hashes = hashes[is_word]
    row_indices = words.owners[is_word]
    bounds = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
    positions, seeds = [], []
    for mask_index, mask in enumerate(config.masks):
        mask_seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_index, np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            mask_seeds += hashes[offset : offset + len(mask_seeds)]
            mask_seeds *= np.uint64(GOLDEN)
        seed_starts = (
            np.arange(len(mask_seeds))
            if bloom is None
            else np.flatnonzero(bloom[_bloom_word_index(mask_seeds)])
        )
        seed_starts = seed_starts[
            row_indices[seed_starts] == row_indices[seed_starts + len(mask) - 1]
        ]
        positions.append(seed_starts)
        seeds.append(mask_seeds[seed_starts])
    positions = np.concatenate(positions)
    seeds = np.concatenate(seeds)
    if bloom is not None:
        might_match = _bloom_bit_mask(seeds) & ~bloom[_bloom_word_index(seeds)] == 0
        positions = positions[might_match]
        seeds = seeds[might_match]
    text_starts = bounds[row_indices[positions]]
    text_ends = bounds[row_indices[positions] + 1]
    context_indices = positions[:, None].astype(np.int32) + np.arange(
        -config.lead, config.window, dtype=np.int32
    )
    out_of_bounds = (context_indices < text_starts[:, None]) | (
        context_indices >= text_ends[:, None]
    )
    context = pa.array(
        hashes.astype(np.int32).take(context_indices.ravel(), mode="clip"),
        mask=out_of_bounds.ravel(),
    )
    return [
        batch["row"].take(row_indices[positions]),
        seeds.view(np.int64),
        pa.FixedSizeListArray.from_arrays(context, context_indices.shape[1]),
        positions - text_starts,
        text_ends - text_starts,
        _bloom_word_index(seeds),
        _bloom_bit_mask(seeds),
    ]


def _bloom_word_index(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> 64 - BLOOM_ADDRESS_BITS).view(np.int64)


def _bloom_bit_mask(seeds: np.ndarray) -> np.ndarray:
    digests = mix64(seeds)
    return np.bitwise_or.reduce(
        [np.uint64(1) << (digests >> 6 * probe & 63) for probe in range(4)]
    ).view(np.int64)
