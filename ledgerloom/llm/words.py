"""Word tokenization and Karp-Rabin hashing of word n-grams."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Byte translation tables that lowercase A-Z and map delimiters to spaces. Delimiters are either
# ASCII whitespace or all non-alphanumeric ASCII characters.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array of hashes, stored as flattened values and the number of hashes per text."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[np.ndarray]) -> "Ragged":
        rows = list(rows)
        sizes = np.array([len(row) for row in rows], np.int64)
        return cls(np.concatenate([np.empty(0, np.uint64), *rows]), sizes)

    def rows(self) -> list[np.ndarray]:
        ends = np.cumsum(self.sizes).tolist()
        return [self.values[start:end] for start, end in zip([0, *ends], ends)]

    def to_arrow(self) -> pa.ListArray:
        offsets = np.r_[0, np.cumsum(self.sizes)].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.values.view(np.int64))


class RollingHash:
    """Polynomial rolling hash modulo 2**64 over a sequence, supporting any window length."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), GOLDEN_RATIO_64, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (values * powers).cumsum()]
        )

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows that begin at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_words(text: bytes, split_table: bytes) -> list[bytes]:
    """Split a text into words using `WHITESPACE_SPLIT_TABLE` or `PUNCTUATION_SPLIT_TABLE`."""
    return text.translate(split_table).split()


def count_words(texts: list[bytes], split_table: bytes) -> np.ndarray:
    """Return the number of words in each text."""
    return _locate_words(texts, split_table)[-1]


def hash_texts(texts: list[bytes], split_table: bytes) -> Ragged:
    """Compute a 64-bit hash of every word in each text, mixing eight bytes at a time."""
    buffer, starts, ends, sizes = _locate_words(texts, split_table)
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    def load_chunks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return (
            uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(word_ends - offsets, 8)]
        )

    hashes = splitmix64_mix(load_chunks(starts, ends)) + (ends - starts).view(
        np.uint64
    ) * np.uint64(GOLDEN_RATIO_64)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
    chunk_indices = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tails = load_chunks(
        np.repeat(starts[long_words], tail_counts) + 8 * chunk_indices,
        np.repeat(ends[long_words], tail_counts),
    )
    tails = splitmix64_mix(
        tails + chunk_indices.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    hashes[long_words] += np.add.reduceat(tails, tail_counts.cumsum() - tail_counts)
    return Ragged(hashes, sizes)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Hash pre-tokenized words, producing the same hashes as `hash_texts`."""
    return hash_texts(words, WHITESPACE_SPLIT_TABLE).values


def _locate_words(texts: list[bytes], split_table: bytes) -> tuple:
    """Return the concatenated texts, word start and end offsets, and the word count per text."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(split_table)
    boundaries = (
        np.flatnonzero(np.diff(np.frombuffer(buffer, np.uint8) != ord(" "))) + 1
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = np.cumsum([0, *[len(text) + 1 for text in texts]])
    return buffer, starts, ends, np.diff(np.searchsorted(starts, text_starts))


def ngram_hashes(word_hashes: Ragged, n: int, keep_short: bool = False) -> Ragged:
    """Return the hash of every word n-gram in each text, in order.

    With ``keep_short``, a text with 1 to ``n - 1`` words produces a single n-gram of all its words.
    """
    counts = np.maximum(word_hashes.sizes - n + 1, (word_hashes.sizes > 0) & keep_short)
    starts = concat_ranges(np.cumsum(word_hashes.sizes) - word_hashes.sizes, counts)
    lengths = np.repeat(np.minimum(word_hashes.sizes, n), counts) if keep_short else n
    return Ragged(RollingHash(word_hashes.values).at(starts, lengths), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
