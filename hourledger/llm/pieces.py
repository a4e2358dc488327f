"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

Text is normalised, which replaces spaces with the marker ``▁``, and split into words wherever no piece spans two
characters: before each run of markers, and usually around line breaks and punctuation. The best segmentation of a
word's first n characters does not depend on what follows. The distinct words are therefore sorted, which is equivalent
to a depth-first traversal of their trie, and each resumes the forward pass from its common prefix with the previous one.

For a unigram model, the best segmentation has the highest total score. BPE scores are merge ranks, and summing them
gives different ids than applying the merges. For BPE, one piece may follow another only if encoding their concatenation
yields the same two pieces. Exactly one path through a word satisfies this rule, and it matches the output of the merges
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from hourledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    broadcast_with_worker_cache,
    find_run_boundaries,
    text_slices,
)
from hourledger.llm.documents import sanitized_text
from hourledger.llm.tokenizing import CachedWordEncoder, to_arrow_id_lists
from hourledger.llm.words import to_utf8_buffers

# SentencePiece's space marker, the decoded text of an unknown piece, and its penalty relative to the lowest score.
MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 1 << 20
_IDS_PER_SLICE = 1 << 20


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``model`` is a serialised unigram or BPE model without user-defined symbols. ``round_trip`` is true if the ids
    decode to the input text. It is false only where the model is lossy: on normalisation, an unknown character,
    or a literal ``▁``.

    Null and empty texts produce no pieces, and long texts are not truncated. Ties between segmentations go to the
    longer last piece. Duplicate rows and null ids are encoded normally, extra columns are ignored, and empty input
    returns no rows.
    """
    get_codec = broadcast_with_worker_cache(docs.sparkSession, model, PieceCodec)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in text_slices(batches):
            ids = get_codec().encode(batch["text"])
            yield [
                batch["doc_id"],
                ids,
                ids.value_lengths(),
                pc.equal(get_codec().decode(ids), batch["text"]),
            ]

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return map_batches(
        texts_df,
        encode_partition,
        "doc_id bigint, piece_ids array<int>, n_pieces bigint, round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Control pieces are skipped, null and out-of-vocabulary ids are
    treated as unknown, and byte pieces that form invalid UTF-8 decode to replacement characters.
    """
    get_codec = broadcast_with_worker_cache(encoded_df.sparkSession, model, PieceCodec)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start, end in pairwise(
                find_run_boundaries(
                    batch["ids"].offsets.to_numpy()[:-1] // _IDS_PER_SLICE
                )
            ):
                yield [
                    batch["doc_id"][start:end],
                    get_codec().decode(batch["ids"][start:end]),
                ]

    ids = coalesce(col("piece_ids").cast("array<int>"), array()).alias("ids")
    return map_batches(
        encoded_df.select(col("doc_id").cast("bigint"), ids),
        decode_partition,
        "doc_id bigint, text string",
    )


class PieceCodec:
    """Per-worker codec. SentencePiece loads the model and normalises text; segmentation is implemented here."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    ids[piece] = piece_id
        if any(MARK in piece.lstrip(MARK) for piece in ids):
            raise ValueError("The model has pieces that reach across words.")
        self._divides = _find_splittable_byte_pairs(ids) if byte_ids else None
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_mark = processor.normalize("a").startswith(MARK)
        self._memo = CachedWordEncoder(_TrieSearch(processor, ids, byte_ids).segment)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(
            pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        )
        return self._memo.encode(data, offsets, self._word_starts(data))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = self._library.unk_id()
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, unknown_id
        )
        data, offsets = to_utf8_buffers(self._surfaces.take(flat_ids))
        text_offsets = offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()]
        first_ids = np.append(flat_ids, unknown_id)[
            np.searchsorted(offsets, text_offsets[:-1], "right") - 1
        ].tolist()
        has_dummy_prefix = [
            self._adds_mark and self._library.id_to_piece(piece_id).startswith(MARK)
            for piece_id in first_ids
        ]
        texts = (
            data[start + skip : end].tobytes()
            for (start, end), skip in zip(pairwise(text_offsets), has_dummy_prefix)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which words start.

        Without byte fallback, only space markers start words, because a run of unknown characters is a single piece.
        """
        first, second, third = MARK.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        marker_offsets = marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
        if self._divides is None:
            return marker_offsets
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.concatenate(
            [marker_offsets, np.flatnonzero(self._divides[byte_pairs]) + 1]
        )


class _TrieSearch:
    """Viterbi search with bounded caches of suffix matches and valid piece transitions."""

    def __init__(
        self,
        processor: SentencePieceProcessor,
        ids: dict[str, int],
        byte_ids: dict[int, int],
    ):
        self._ids = ids
        self._byte_ids = byte_ids
        self._unknown_id = processor.unk_id()
        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        self._merges = _is_bpe(processor)
        self._steps = {}
        self._follows = defaultdict(dict)
        self._remembered = 0

    def segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word. ``words`` must be normalised, distinct and sorted."""
        if self._remembered > _MAX_CACHE_ENTRIES:
            self._steps, self._follows, self._remembered = {}, defaultdict(dict), 0
        # One node per character on the current trie path: the forward score, the last piece of the best
        # segmentation and its ids, and the longest suffix of the path that is a prefix of some piece.
        path = [(0.0, "", (), "")]
        previous_word = ""
        segmentations = []
        step_cache, is_bpe = self._steps, self._merges
        for word in words.to_numpy(zero_copy_only=False):
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix = path[-1][3]
            for char in word[prefix_length:]:
                suffix, candidates = step_cache.get(suffix + char) or self._step(
                    suffix + char
                )
                best = None
                for piece, length, score, ids, can_follow in candidates:
                    forward_score, previous_piece, _, _ = path[-length]
                    if is_bpe:
                        if (
                            can_follow[previous_piece]
                            if previous_piece in can_follow
                            else self._may_follow(previous_piece, piece)
                        ):
                            best = forward_score + score, piece, ids, suffix
                            break
                    elif best is None or forward_score + score > best[0]:
                        best = forward_score + score, piece, ids, suffix
                path.append(best)
            segmentations.append(self._trace_back(path))
            previous_word = word
        return to_arrow_id_lists(segmentations)

    def _trace_back(self, path: list[tuple]) -> list[int]:
        reversed_ids, end = [], len(path) - 1
        while end:
            _, piece, ids, _ = path[end]
            reversed_ids += ids
            end -= len(piece)
        if not self._byte_ids:  # Collapse each run of unknown characters into one piece
            reversed_ids = [
                piece_id
                for next_id, piece_id in pairwise([None, *reversed_ids])
                if not piece_id == next_id == self._unknown_id
            ]
        return reversed_ids[::-1]

    def _step(self, text: str) -> tuple[str, list[tuple]]:
        """Return and cache the suffix of ``text`` to carry into the next step, and the pieces ``text`` ends with.

        Pieces are ordered longest first, each with its ids in reverse order.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (suffix, self._scores[suffix], [self._ids[suffix]])
            for suffix in suffixes
            if suffix in self._ids
        ]
        if text[-1] not in self._ids:
            fallback_ids = [
                self._byte_ids[byte]
                for byte in text[-1].encode()[::-1]
                if self._byte_ids
            ]
            pieces.append(
                (text[-1], self._unknown_score, fallback_ids or [self._unknown_id])
            )
        candidates = [
            (sys.intern(piece), len(piece), *rest, self._follows[piece])
            for piece, *rest in pieces
        ]
        self._steps[text] = (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )
        self._remembered += len(candidates)
        return self._steps[text]

    def _may_follow(self, previous_piece: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) reproduce two pieces from their characters."""
        symbols = list(previous_piece + piece)
        while merges := [
            (self._scores[a + b], -i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in self._ids
        ]:
            i = -max(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        self._follows[piece][previous_piece] = symbols == (
            [previous_piece, piece] if previous_piece else [piece]
        )
        self._remembered += 1
        return self._follows[piece][previous_piece]


def _find_splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no piece and whose second byte starts a character."""
    is_splittable = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
    is_splittable[
        [
            first << 8 | second
            for piece in pieces
            for first, second in pairwise(piece.encode())
        ]
    ] = False
    return is_splittable


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model. SentencePiece does not expose the model type, but only unigram supports n-best encoding."""
    try:
        return not processor.nbest_encode_as_ids("a", nbest_size=1)
    except RuntimeError:
        return True
