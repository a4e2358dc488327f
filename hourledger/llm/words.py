"""Vectorized word splitting and hashing, using flat arrays of offsets and 64-bit hashes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from hourledger.llm.batches import offsets_of

# Odd multipliers with well-distributed bits; the last two come from the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying the bytes. Inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Words:
    """The words in an array of texts, split on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. Word j belongs to text ``owners[j]``, and text i has
    ``counts[i]`` words starting at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffers(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.strings = from_utf8_buffers(
            self.data[is_word_byte], offsets_of(self.ends - self.starts)
        )

    def hashes(self, normalize: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return the hash of each normalized word. Each distinct word is normalized and hashed only once."""
        encoded = self.strings.dictionary_encode()
        distinct = (
            normalize(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[encoded.indices]


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN
) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``hashes[start:end]``, in constant time per span using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(MIX_2)
    return values ^ (values >> 31)
