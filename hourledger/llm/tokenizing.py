"""Word-level tokenization with a cache, so that repeated words are not tokenized again."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise, product
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hourledger.llm.batches import offsets_of, broadcast_with_worker_cache
from hourledger.llm.words import (
    GOLDEN,
    MIX_1,
    MIX_2,
    mix64,
    from_utf8_buffers,
    to_utf8_buffers,
)

# The per-worker cache uses 32 bytes per slot and 4 bytes per token id.
MEMO_SLOTS, MEMO_IDS = 1 << 20, 1 << 23
_WORDS_PER_STEP = 1 << 17  # small enough for the working arrays to fit in the CPU cache
_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_WORDS_PER_CALL = 100
# UTF-8 lead bytes that can start a whitespace character.
_IS_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Lead bytes of two-byte Latin and Cyrillic letters, and trail bytes of the only non-letters in that range, × and ÷.
_IS_LETTER_LEAD_BYTE = np.isin(np.arange(256), [*range(0xC3, 0xCA), 0xD0, 0xD1])
_IS_SYMBOL_TRAIL_BYTE = np.isin(np.arange(256), [0x97, 0xB7])
_TRAILING_PUNCTUATION = ".,;:!?#$%&*)"
# Lowercase Latin and Cyrillic letters, whose normalization is context-independent.
_PLAIN_LETTERS = "".join(
    map(
        chr,
        [
            *range(0x61, 0x7B),
            *range(0xDF, 0xF7),
            *range(0xF8, 0x100),
            *range(0x430, 0x460),
        ],
    )
)
_PROBE_TEXT = "It's of the  best.\nA Test,\n\nof 12 345 \n e.g., Words;\r\n\tin été - OK.'s é.) a\u00a0  B \u0301c I\u0307 "

Encoder = Callable[[pa.Array], pa.ListArray]


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def to_arrow_id_lists(id_lists: list) -> pa.ListArray:
    """Convert sequences of token ids to an Arrow list array."""
    offsets = offsets_of([len(ids) for ids in id_lists])
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    )


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of short words in a fixed-size hash table.

    The cache is direct-mapped: a collision evicts the existing entry. Slots store the word's bytes, so there are no
    false hits. ``encode_words`` receives the cache misses, deduplicated and sorted.
    """

    def __init__(self, encode_words: Encoder):
        self._encode_words = encode_words
        # Slot layout: the padded word bytes, then the packed token offset, token count and word length.
        self._slots = np.zeros((MEMO_SLOTS, 4), np.uint64)
        self._ids = np.empty(MEMO_IDS, np.int32)
        self._used = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> pa.ListArray:
        """Encode the texts delimited by ``offsets`` in ``data``, splitting them into words at ``split_points``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
        ids = []
        counts = []
        for chunk_start in range(0, len(word_offsets), _WORDS_PER_STEP):
            starts, chunk_counts = self._look_up(
                padded, word_offsets[chunk_start : chunk_start + _WORDS_PER_STEP + 1]
            )
            id_offsets = offsets_of(chunk_counts)
            ids.append(
                self._ids[
                    np.repeat(starts - id_offsets[:-1], chunk_counts)
                    + np.arange(id_offsets[-1])
                ]
            )
            counts.append(chunk_counts)
        id_offsets = offsets_of(np.concatenate(counts))[
            np.searchsorted(word_offsets, offsets)
        ]
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(ids))

    def _look_up(
        self, padded: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's offset in the id buffer and its token count, encoding any cache misses."""
        if self._used >= MEMO_IDS:
            self._slots[:], self._used = 0, 0
        lengths = np.diff(offsets)
        windows = np.ndarray(
            len(padded) - _KEY_BYTES, f"V{_KEY_BYTES}", padded, strides=1
        )
        keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 3) & _KEY_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        slot_indices = (
            mix64(keys @ np.array([GOLDEN, MIX_1, MIX_2], np.uint64)) & MEMO_SLOTS - 1
        ).view(np.int64)
        slots = self._slots.take(slot_indices, axis=0)
        metadata = slots[:, 3].view(np.int64)
        starts = metadata >> 32
        counts = metadata >> 8 & 0xFFFFFF
        is_miss = metadata & 0xFF != lengths
        for part in range(3):
            is_miss |= slots[:, part] != keys[:, part]
        if len(misses := np.flatnonzero(is_miss)):
            words = from_utf8_buffers(padded, offsets).take(misses).dictionary_encode()
            order = pc.sort_indices(words.dictionary)
            id_offsets = self._keep(self._encode_words(words.dictionary.take(order)))
            ranks = np.argsort(order)[words.indices]
            starts[misses], counts[misses] = (
                id_offsets[ranks],
                np.diff(id_offsets)[ranks],
            )
            cacheable = misses[lengths[misses] <= _KEY_BYTES]
            metadata = (
                starts[cacheable] << 32 | counts[cacheable] << 8 | lengths[cacheable]
            )
            self._slots[slot_indices[cacheable]] = np.column_stack(
                [keys[cacheable], metadata.view(np.uint64)]
            )
        return starts, counts

    def _keep(self, ids: pa.ListArray) -> np.ndarray:
        """Append lists of token ids to the id buffer and return their offsets."""
        offsets = self._used + ids.offsets.to_numpy().astype(np.int64)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._used : offsets[-1]], self._used = (
            ids.values.to_numpy(),
            offsets[-1],
        )
        return offsets


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer, loaded from its JSON definition, for use in Spark tasks.

    Adds no special tokens and applies no truncation or padding. With ``plain_specials``, special-token strings in
    the input are treated as ordinary text. Probe texts determine how finely input can be split, and whether a word's
    first letter can be lowercased, without changing the ids. If tokens span whitespace, texts are encoded unsplit.
    """

    def __init__(
        self, spark: SparkSession, definition: bytes, plain_specials: bool = False
    ):
        self.vocabulary_size = _load_tokenizer(
            definition, plain_specials
        ).get_vocab_size()
        self._encoder = broadcast_with_worker_cache(
            spark,
            definition,
            lambda json: _select_encoder(_load_tokenizer(json, plain_specials)),
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts``, with ``eos_id`` after each text, and the per-text offsets."""
        ids = self._encoder()(texts)
        offsets = ids.offsets.to_numpy()
        return np.insert(
            ids.values.to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))


def _load_tokenizer(definition: bytes, plain_specials: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = plain_specials
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _select_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return the cheapest encoder that matches the tokenizer's own output on the probe texts."""

    def encode_by_word(
        cache: CachedWordEncoder, punctuation: str, fold_case: bool, texts: pa.Array
    ) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        starts = _word_starts(data, offsets)
        if fold_case:
            data = data.copy()
            data[starts[_IS_LETTER[data[starts + 1]]] + 1] |= 0x20
        return cache.encode(
            data,
            offsets,
            np.concatenate(
                [starts, _find_punctuation_after_letters(data, punctuation)]
            ),
        )

    def encode_unsplit(texts: pa.Array) -> pa.ListArray:
        return to_arrow_id_lists(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    added_token_probes = (
        f" {token.content} {token.content.title()}"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation_probes = (f"a{char}b" for char in _TRAILING_PUNCTUATION)
    probes = pa.array(
        [
            _PROBE_TEXT,
            " ".join(reversed(_PROBE_TEXT.split(" "))),
            *added_token_probes,
            *punctuation_probes,
        ]
    )
    word_encoders = _build_fast_path_encoder(tokenizer), partial(
        _encode_words, tokenizer
    )
    for encode_words, punctuation, fold_case in product(
        word_encoders, (_TRAILING_PUNCTUATION, ""), (True, False)
    ):
        encoder = partial(
            encode_by_word, CachedWordEncoder(encode_words), punctuation, fold_case
        )
        if encoder(probes).equals(encode_unsplit(probes)):
            return encoder
    return encode_unsplit


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and newlines that are guaranteed to directly precede a word."""
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    is_separator[offsets[offsets > 0] - 1] = False
    positions = np.flatnonzero(is_separator)
    return positions[~_IS_SPACE_LEAD_BYTE[data[positions + 1]]]


def _find_punctuation_after_letters(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return the positions of ``punctuation`` characters that are guaranteed to follow a letter."""
    table = bytes(chr(byte) in punctuation for byte in range(256))
    positions = (
        np.flatnonzero(np.frombuffer(data[2:].tobytes().translate(table), bool)) + 2
    )
    previous = data[positions - 1]
    return positions[
        _IS_LETTER[previous]
        | _IS_LETTER_LEAD_BYTE[data[positions - 2]] & ~_IS_SYMBOL_TRAIL_BYTE[previous]
    ]


def _build_fast_path_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that passes plain words (a space followed by plain letters) directly to the tokenizer's model.

    This takes a third of the time, since normalization and pre-tokenization are precomputed once per letter. All
    other words go through the full pipeline.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    letter_pieces = {
        letter: pre_tokenize(f" a{letter}") for letter in ["", *_PLAIN_LETTERS]
    }
    added_tokens = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(len(pieces) != 1 for pieces in letter_pieces.values()) or any(
        set(token) <= letter_pieces.keys() for token in added_tokens
    ):
        return partial(_encode_words, tokenizer)
    (prefix,) = letter_pieces.pop("")
    char_map = str.maketrans(
        {" ": prefix[:-1]}
        | {
            letter: piece.removeprefix(prefix)
            for letter, (piece,) in letter_pieces.items()
        }
    )
    tokenize = tokenizer.model.tokenize

    def encode(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^ [{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(char_map))]
            offsets.append(len(ids))
        plain_ids = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        all_ids = pa.concat_arrays(
            [plain_ids, _encode_words(tokenizer, words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )

    return encode


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in concatenated batches, then map the tokens back to their words by offset.

    Batching amortizes the per-call overhead, which is as large as the cost of encoding one word.
    """
    if not len(words):
        return to_arrow_id_lists([])
    data, offsets = to_utf8_buffers(words)
    continues_batch = np.isin(offsets[:-1], _word_starts(data, offsets))
    continues_batch[::_WORDS_PER_CALL] = False
    char_offsets = offsets_of(pc.utf8_length(words).to_numpy())
    ids, counts = [], []
    for start, end in pairwise(
        [*np.flatnonzero(~continues_batch).tolist(), len(words)]
    ):
        encoding = tokenizer.encode(
            data[offsets[start] : offsets[end]].tobytes().decode(),
            add_special_tokens=False,
        )
        token_ends = np.fromiter(
            map(itemgetter(1), encoding.offsets), np.int64, len(encoding)
        )
        word_indices = np.searchsorted(
            char_offsets[start + 1 : end], token_ends + char_offsets[start]
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(np.bincount(word_indices, minlength=end - start))
    return pa.ListArray.from_arrays(
        offsets_of(np.concatenate(counts)), np.concatenate(ids)
    )
