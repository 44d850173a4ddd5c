"""Feature extraction for the two co-training views: text content and page metadata."""

import string

import numpy as np
import pyarrow as pa

from ledgerloom.llm.words import WHITESPACE_SPLIT_TABLE, hash_texts, splitmix64_mix

WORD_BUCKETS = 32
ORIGIN_BUCKETS = 32

# Bytes are counted by class: each punctuation mark, lowercase, uppercase, digit, space and other.
_CHARACTER_CLASSES = [
    *string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
            0,
        )
        for byte in range(256)
    ]
)
_TERMINAL_PUNCTUATION = (b".", b"!", b"?", b'"')
_SHORT_LINE_BYTES = 30

CONTENT_SLICE = slice(0, 1 + len(_CHARACTER_CLASSES) + WORD_BUCKETS + 5)
METADATA_SLICE = slice(CONTENT_SLICE.stop, CONTENT_SLICE.stop + ORIGIN_BUCKETS + 9)
NUM_FEATURES = METADATA_SLICE.stop


def extract_features(texts: list[bytes], origin_buckets: list[list[int]]) -> np.ndarray:
    """Return one row of concatenated content and metadata features per text.

    Texts without words get all zeros. ``origin_buckets`` holds each text's hash buckets for fields
    such as source and language.
    """
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    hashed_texts = hash_texts(texts, WHITESPACE_SPLIT_TABLE).rows()
    for row, text, buckets, word_hashes in zip(
        features, texts, origin_buckets, hashed_texts
    ):
        if len(word_hashes):
            np.concatenate(
                [
                    *_extract_content_features(text, word_hashes),
                    *_extract_metadata_features(text, buckets),
                ],
                out=row,
            )
    return features


def _extract_content_features(text: bytes, word_hashes: np.ndarray) -> list:
    """Extract character class frequencies, a hashed bag of words and repetition statistics."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    bucket_counts = np.bincount(
        (word_hashes % WORD_BUCKETS).astype(np.intp), minlength=WORD_BUCKETS
    )
    word_counts = _count_occurrences(word_hashes)
    bigrams = splitmix64_mix(word_hashes[:-1]) + word_hashes[1:]
    repetition_stats = [
        len(word_counts) / len(word_hashes),
        (word_counts.max() - 1) / len(word_hashes),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(word_hashes),
        (len(bigrams) - np.count_nonzero(_count_occurrences(bigrams)))
        / len(word_hashes),
        np.log(len(text) / len(word_hashes)),
    ]
    char_frequencies = np.bincount(_BYTE_TO_CLASS, byte_counts) / len(text)
    return [
        np.sqrt(char_frequencies),
        np.sqrt(bucket_counts / len(word_hashes)),
        repetition_stats,
    ]


def _extract_metadata_features(text: bytes, origin_buckets: list[int]) -> list:
    """Extract origin bucket counts, text size, compression ratio and line statistics."""
    lines = text.splitlines()
    line_lengths = list(map(len, lines))
    compression_ratio = len(pa.compress(text, "zstd")) / len(text)
    page_stats = [
        *np.log([len(text), len(lines), max(line_lengths), compression_ratio]),
        len(text) ** -0.5,
        min(compression_ratio, 1.0),
        sum(line.endswith(_TERMINAL_PUNCTUATION) for line in lines) / len(lines),
        sum(length < _SHORT_LINE_BYTES for length in line_lengths) / len(lines),
        len(set(lines)) / len(lines),
    ]
    return [
        np.bincount(np.array(origin_buckets, np.intp), minlength=ORIGIN_BUCKETS),
        page_stats,
    ]


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value."""
    sorted_values = np.sort(values)
    run_ends = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.diff(np.concatenate([[0], run_ends, [len(values)]]))
