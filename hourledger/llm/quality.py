"""A document quality filter trained on pairwise preferences.

In the Bradley-Terry model, each document has a strength, and the log-odds that one is preferred to another equal the
difference in strength. Here strength is linear in the text features, so the weights are fitted by minimising a logistic
loss on feature differences. Preferences provide a ranking but no decision threshold, so the threshold is set at a
quantile of the strengths across the whole corpus.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    xxhash64,
    zip_with,
)

from hourledger.llm.batches import Columns, map_texts, offsets_of
from hourledger.llm.documents import ROW_KEY_DDL, select_keyed_texts, drop_rejected_rows
from hourledger.llm.words import Words, span_hashes
from hourledger.operators.joins import bloom_prefilter
from hourledger.session import materialize

MAX_PAIRS = 50_000
STRENGTH_BINS = 1 << 16

# ASCII character classes whose relative frequencies are features. Remaining ASCII and non-ASCII form two more classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 2)
                if chr(byte) in chars
            ),
            byte >> 7,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_EDGES = (2, 3, 4, 6, 9, 13, 25)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
N_FEATURES = (
    len(_CHAR_CLASSES) + 2 + len(_WORD_LENGTH_EDGES) + 1 + len(_REPEAT_NGRAM_SIZES) + 4
)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``).

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The weights are fitted on a sample of at most
    ``max_pairs`` good/bad document pairs. The score is the probability of being preferred to a document at the
    ``reject_share`` quantile of all strengths, which defaults to the quantile that best separates the labels.

    Scores use the full text and nothing else, so identical texts tie. Null text is treated as empty. Null labels,
    labels of unknown documents and evenly split conflicting labels are ignored. Unless both classes are present,
    every score is 0.5. Duplicate rows and null ids are scored normally, extra columns are ignored, and empty input
    returns no rows.
    """
    return _score_rows(docs, labels, reject_share, max_pairs).select(
        "row.doc_id", "strength", "score", "predicted"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Drop the rows of ``docs`` for which ``score_quality`` predicts 0, preserving all columns."""
    rejected_df = (
        _score_rows(docs, labels, reject_share, max_pairs)
        .filter("predicted = 0")
        .select("row")
    )
    return drop_rejected_rows(docs, materialize(rejected_df))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each ``row`` key with its ``doc_id`` and ``features``: ``N_FEATURES`` text statistics in [0, 1]."""
    features_df = map_texts(
        select_keyed_texts(docs),
        _compute_batch_features,
        f"{ROW_KEY_DDL}, features array<float>",
    )
    return materialize(features_df.withColumn("doc_id", col("row.doc_id")))


def build_preference_pairs(labels: DataFrame) -> DataFrame:
    """Build pairs of a good ``winner`` and a bad ``loser``, about one per row of ``labels`` (``doc_id``, ``good``).

    Documents are hashed into buckets that each hold a few of the minority class, then paired with one document of
    the opposite class from the same bucket.
    """
    class_counts = [row["count"] for row in labels.groupBy("good").count().collect()]
    bucketed_df = labels.withColumn(
        "heat", pmod(xxhash64("doc_id"), lit(min(class_counts, default=0) // 3 + 1))
    )
    opposite_class = bucketed_df.groupBy("heat", (~col("good")).alias("good"))
    opposite_class = opposite_class.agg(
        min_by("doc_id", xxhash64("doc_id", "heat")).alias("opponent")
    )
    return bucketed_df.join(materialize(opposite_class), ["heat", "good"]).selectExpr(
        "if(good, doc_id, opponent) AS winner", "if(good, opponent, doc_id) AS loser"
    )


def fit_weights(
    features_df: DataFrame, preferences_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit MAP weights to ``preferences_df`` (``winner`` and ``loser`` ids) under a Gaussian prior.

    At most ``max_pairs`` pairs are sampled, by lowest hash. Pairs with an unknown document are skipped.
    """
    pairs_df = materialize(
        preferences_df.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
            max_pairs
        )
    )
    ids_df = pairs_df.select(
        explode(array("winner", "loser").cast("array<bigint>")).alias("doc_id")
    )
    doc_features_df = (
        bloom_prefilter(features_df, ids_df, ["doc_id"])
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    pair_features_df = pairs_df.join(
        doc_features_df.toDF("winner", "won"), "winner"
    ).join(doc_features_df.toDF("loser", "lost"), "loser")
    sample = pair_features_df.select(
        "winner",
        "loser",
        zip_with("won", "lost", lambda a, b: a - b).alias("difference"),
    ).toArrow()
    differences = pc.list_flatten(
        sample.sort_by([("winner", "ascending"), ("loser", "ascending")])["difference"]
    )
    return _minimise_logistic_loss(
        differences.to_numpy().reshape(-1, N_FEATURES).astype(float)
    )


def _score_rows(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_pairs: int
) -> DataFrame:
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    features_df = extract_text_features(docs)
    majority_labels_df = labels.groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    ).agg(avg("quality").alias("mean"))
    majority_labels_df = majority_labels_df.filter("mean != 0.5").selectExpr(
        "doc_id", "mean > 0.5 AS good"
    )
    matched_labels_df = materialize(
        majority_labels_df.join(features_df, "doc_id", "left_semi")
    )
    weights = fit_weights(
        features_df, build_preference_pairs(matched_labels_df), max_pairs
    )
    terms = zip_with(
        "features", lit(weights.tolist()), lambda value, weight: value * weight
    )
    strengths_df = features_df.select(
        "row",
        "doc_id",
        aggregate(terms, lit(0.0), lambda acc, x: acc + x).alias("strength"),
    )
    score = _logistic(
        col("strength")
        - _compute_strength_threshold(
            strengths_df, matched_labels_df, weights, reject_share
        )
    )
    return strengths_df.select(
        "row",
        "strength",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _compute_strength_threshold(
    strengths_df: DataFrame,
    labels: DataFrame,
    weights: np.ndarray,
    reject_share: float | None,
) -> float:
    """Estimate the threshold quantile from a histogram of ``STRENGTH_BINS`` bins covering all possible strengths."""
    min_strength = weights.clip(max=0).sum()
    bin_width = np.abs(weights).sum() / STRENGTH_BINS
    if not bin_width:
        return 0.0
    bin_index = floor((col("strength") - float(min_strength)) / float(bin_width)).alias(
        "bin"
    )
    label_class = coalesce(col("good").cast("int"), lit(2)).alias("kind")
    histogram = (
        strengths_df.select("doc_id", bin_index)
        .join(labels, "doc_id", "left")
        .groupBy(label_class, "bin")
        .count()
        .toArrow()
    )
    counts = np.zeros((3, STRENGTH_BINS), np.int64)
    np.add.at(
        counts,
        (histogram["kind"].to_numpy(), np.clip(histogram["bin"], 0, STRENGTH_BINS - 1)),
        histogram["count"],
    )
    bad_below, good_below, unlabelled_below = map(offsets_of, counts)
    total_below = bad_below + good_below + unlabelled_below
    if reject_share is None:
        n_rejected = total_below[_middle_argmin(good_below - bad_below)]
    else:
        n_rejected = reject_share * total_below[-1]
    upper_edge = np.searchsorted(total_below, total_below[-1])
    lower_edge = np.searchsorted(total_below, 0, "right") - 1
    return float(
        min_strength
        + bin_width
        * np.clip(
            _middle_argmin(np.abs(total_below - n_rejected)), lower_edge, upper_edge
        )
    )


def _middle_argmin(values: np.ndarray) -> int:
    indices = np.flatnonzero(values == values.min())
    return indices[len(indices) // 2]


def _minimise_logistic_loss(differences: np.ndarray) -> np.ndarray:
    """Run Newton's method on RMS-scaled features. The scale has a lower bound to avoid inflating rare features."""
    scale = np.sqrt(np.square(differences).sum(axis=0) / max(len(differences), 1)).clip(
        min=0.05
    )
    scaled = differences / scale
    weights = np.zeros(N_FEATURES)

    def loss(candidate: np.ndarray) -> float:
        return np.logaddexp(0, -scaled @ candidate).sum() + candidate @ candidate / 2

    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        hessian = (scaled.T * (error_prob * (1 - error_prob))) @ scaled + np.eye(
            N_FEATURES
        )
        step = np.linalg.solve(hessian, scaled.T @ error_prob - weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _compute_batch_features(batch: pa.RecordBatch) -> Columns:
    """Compute character class and word length frequencies, repetition ratios, and text and line length features."""
    words = Words(batch["text"])
    n_rows = batch.num_rows
    hashes = words.hashes(pc.utf8_lower)
    n_words = words.counts.clip(min=1)

    def count_by_class(
        row_indices: np.ndarray, class_ids: np.ndarray, n_classes: int
    ) -> np.ndarray:
        return np.bincount(
            row_indices * n_classes + class_ids, minlength=n_rows * n_classes
        ).reshape(n_rows, n_classes)

    def sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        starts = np.flatnonzero(
            np.arange(len(hashes)) + n <= words.bounds[1:][words.owners]
        )
        ngram_hashes = span_hashes(hashes, starts, starts + n)
        keys = np.sort(
            words.owners[starts].astype(np.uint64) << 40 | ngram_hashes >> 24
        )
        return (
            np.bincount(
                (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64),
                minlength=n_rows,
            )
            / n_words
        )

    char_counts = count_by_class(
        np.repeat(np.arange(n_rows), np.diff(words.offsets)),
        _BYTE_TO_CHAR_CLASS[words.data],
        len(_CHAR_CLASSES) + 2,
    )
    length_bins = np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts, "right"
    )
    adjacent_repeat_rows = words.owners[1:][
        (hashes[1:] == hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
    ]
    n_lines = char_counts[:, _BYTE_TO_CHAR_CLASS[ord("\n")]] + 1
    features = np.column_stack(
        [
            sqrt_frequencies(char_counts),
            sqrt_frequencies(
                count_by_class(words.owners, length_bins, len(_WORD_LENGTH_EDGES) + 1)
            ),
            *map(duplicate_ngram_ratio, _REPEAT_NGRAM_SIZES),
            np.sqrt(np.bincount(adjacent_repeat_rows, minlength=n_rows) / n_words),
            1 / np.sqrt(1 + words.counts),
            1 / (1 + np.log1p(words.counts)),
            1 / (1 + np.log1p(words.counts / n_lines)),
        ]
    )
    return [
        batch["row"],
        pa.FixedSizeListArray.from_arrays(
            features.astype(np.float32).ravel(), N_FEATURES
        ),
    ]
