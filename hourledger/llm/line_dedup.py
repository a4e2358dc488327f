"""Hash-based deduplication of lines or paragraphs.

Texts are split into units, each unit is normalized and hashed, and the digests are grouped across the whole corpus.
The first occurrence of each unit is kept and all others are removed.

A passage pasted into the middle of a line shares no complete line with its source, so word n-grams starting at
content-defined positions are also used as units. They are selected by winnowing (Schleimer et al., 2003), which picks
the same positions in every copy of a passage regardless of the surrounding text.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hourledger.llm.batches import Columns, map_texts
from hourledger.llm.documents import (
    ROW_KEY_DDL,
    pack_documents,
    row_key,
    sanitized_text,
)
from hourledger.llm.words import MIX_1, Words, span_hashes
from hourledger.operators.joins import lookup_join, bloom_prefilter
from hourledger.session import materialize, materialize_with_cleanup

# Each window of this many n-grams yields at least one unit. Fewer words than this remain at either end of a passage.
WINNOW_WIDTH = 8
MIN_LINE_BREAKS_BY_KIND = {"line": 1, "paragraph": 2}

_UNITS_SCHEMA = (
    f"{ROW_KEY_DDL}, rank double, digest bigint, checksum int, start int, end int"
)
_DEDUPED_TEXT_SCHEMA = "text string, removed array<struct<start: int, end: int, n_words: int, kept_in: bigint>>"
_REST_OF_LINE = re.compile(r"[^\S\n]*(\n|\Z)?")


@dataclass(frozen=True)
class SpanDedupConfig:
    """Settings that define a duplicate span.

    ``kind`` is ``line`` or ``paragraph``; paragraphs are separated by blank lines. Unless ``passage_words`` is None,
    every duplicate passage of at least that many words is also found within and across them. A run of duplicate
    units is removed only if it has at least ``min_words`` words, since short lines repeat by chance.
    """

    kind: str = "line"
    passage_words: int | None = 50
    min_words: int = 4

    def __post_init__(self):
        if self.kind not in MIN_LINE_BREAKS_BY_KIND:
            raise ValueError(
                f"kind must be one of {', '.join(MIN_LINE_BREAKS_BY_KIND)}"
            )
        if self.passage_words is not None and self.passage_words < 2 * WINNOW_WIDTH:
            raise ValueError(f"passage_words must be at least {2 * WINNOW_WIDTH}")

    @property
    def stretch_words(self) -> int:
        """The n-gram length for winnowing, and so the minimum number of words removed from a duplicate passage."""
        return self.passage_words - WINNOW_WIDTH + 1


def remove_duplicate_spans(
    docs: DataFrame,
    config: SpanDedupConfig = SpanDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return ``docs`` with all but the first occurrence of each unit removed from ``text``.

    Units are compared by their words, ignoring case, Unicode form and whitespace. Occurrences are ordered by the
    numeric ``rank`` if given, then by ``doc_id`` (nulls last in both), then by position in the text.

    The added ``removed`` column lists the removed spans: ``start`` and ``end`` in code points of the original text,
    ``n_words``, and ``kept_in``, the document containing the first occurrence of the span's first unit. An existing
    ``removed`` column is overwritten; all other columns are passed through.

    Every row is returned. Null and empty texts are unchanged, and long texts are searched in full. Different texts
    with the same id are ordered by hash; rows with the same id and text count as one occurrence and get the same
    result. Empty input returns no rows.
    """
    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, config, rank)
    )
    result_type = StructType.fromDDL(_DEDUPED_TEXT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            _remove_spans(text.as_py(), spans.as_py(), config.min_words)
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(results, arrow_type, size=len(texts))

    has_spans = col("spans").isNotNull()
    # Mark as nondeterministic, or Spark inlines the UDF into a caller's filter and runs it in two workers per task.
    deduped = remove_spans_udf.asNondeterministic()(
        when(has_spans, make_valid_utf8("document.text")), col("spans")
    )
    joined = (
        pack_documents(docs)
        .join(duplicate_spans, "row", "left")
        .select("document", deduped.alias("cut"))
    )
    text = coalesce("cut.text", "document.text")
    updated_doc = (
        col("document").withField("text", text).withField("removed", col("cut.removed"))
    )
    return joined.select(updated_doc.alias("document")).select("document.*")


def _find_duplicate_spans(
    docs: DataFrame, config: SpanDedupConfig, rank: Column | None
) -> DataFrame:
    """Return the ``spans`` of units that duplicate an earlier occurrence, for each ``row`` that has any."""
    rank = (
        lit(0.0) if rank is None else coalesce(rank.cast("double"), lit(float("inf")))
    )
    texts = docs.select(
        row_key().alias("row"), rank.alias("rank"), sanitized_text().alias("text")
    )
    units = materialize(
        map_texts(texts, lambda batch: _hash_units(batch, config), _UNITS_SCHEMA)
    )

    # Most units are unique. Count the digests alone first to avoid shuffling those units' positions.
    duplicate_digests = materialize(
        units.groupBy("digest").count().filter("count > 1").select("digest")
    )
    sort_key = struct(
        "rank", isnull("row.doc_id").alias("unnamed"), "row", "start", "end"
    )
    candidates = bloom_prefilter(units, duplicate_digests, ["digest"]).select(
        "digest", "checksum", sort_key.alias("own")
    )
    candidates = materialize(candidates)
    first_occurrences = candidates.groupBy("digest", "checksum").agg(
        F.min("own").alias("first")
    )
    is_duplicate = (col("own.row") != col("first.row")) | (
        col("own.start") >= col("first.end")
    )
    duplicates = lookup_join(
        candidates, first_occurrences, ["digest", "checksum"], where=is_duplicate
    )
    span = struct("own.start", "own.end", col("first.row.doc_id").alias("kept_in"))
    return duplicates.groupBy("own.row").agg(
        sort_array(collect_set(span)).alias("spans")
    )


def _hash_units(batch: pa.RecordBatch, config: SpanDedupConfig) -> Columns:
    words = Words(batch["text"])
    hashes = words.hashes(
        lambda vocabulary: pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD"))
    )
    starts, ends = _find_line_boundaries(words, MIN_LINE_BREAKS_BY_KIND[config.kind])
    if config.passage_words:
        ngram_starts = _winnow(words, hashes, config.stretch_words)
        starts = np.concatenate([starts, ngram_starts])
        ends = np.concatenate([ends, ngram_starts + config.stretch_words])
    row_indices = words.owners[starts]
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(words.offsets)[row_indices]
    return [
        batch["row"].take(row_indices),
        batch["rank"].take(row_indices),
        span_hashes(hashes, starts, ends).view(np.int64),
        span_hashes(hashes, starts, ends, MIX_1).astype(np.int32),
        to_code_point_offsets(words.starts[starts]) - text_starts,
        to_code_point_offsets(words.ends[ends - 1]) - text_starts,
    ]


def _find_line_boundaries(
    words: Words, min_breaks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of segments separated by at least ``min_breaks`` line breaks."""
    next_word_indices = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    is_boundary = (
        np.bincount(next_word_indices, minlength=len(words.starts) + 1) >= min_breaks
    )
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def _winnow(words: Words, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start indices of n-grams whose hash is the minimum in some window of ``WINNOW_WIDTH`` n-grams."""
    n_words, padding = len(hashes), WINNOW_WIDTH - 1
    starts = np.flatnonzero(
        np.arange(n_words) + ngram_size <= words.bounds[1:][words.owners]
    )
    padded = np.full(n_words + 2 * padding, np.iinfo(np.uint64).max)
    padded[starts + padding] = ngram_hashes = span_hashes(
        hashes, starts, starts + ngram_size
    )
    window_mins = np.minimum.reduce(
        [padded[shift : shift + n_words + padding] for shift in range(WINNOW_WIDTH)]
    )
    max_window_mins = np.maximum.reduce(
        [window_mins[shift : shift + n_words] for shift in range(WINNOW_WIDTH)]
    )
    return starts[ngram_hashes == max_window_mins[starts]]


def _remove_spans(text: str | None, spans: list[dict] | None, min_words: int) -> dict:
    """Merge the sorted ``spans`` into runs and remove them. Complete lines are removed with their line break."""
    runs = []
    for span in spans or ():
        if runs and not text[runs[-1]["end"] : span["start"]].strip():
            runs[-1]["end"] = max(runs[-1]["end"], span["end"])
        else:
            runs.append(span)
    segments, removed, cursor = [], [], 0
    for run in runs:
        start, end = run["start"], run["end"]
        if (n_words := len(text[start:end].split())) < min_words:
            continue
        trailing = _REST_OF_LINE.match(text, end)
        if trailing[1] is None:
            end = trailing.end()
        elif not text[(line_start := text.rfind("\n", 0, start) + 1) : start].strip():
            start, end = line_start, trailing.end()
        segments.append(text[cursor:start])
        removed.append({**run, "start": start, "end": end, "n_words": n_words})
        cursor = end
    return {
        "text": "".join([*segments, text[cursor:]]) if removed else None,
        "removed": removed,
    }
