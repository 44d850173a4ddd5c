"""Gap-weighted subsequence kernel (Lodhi et al., 2002) for word similarity.

Similarity is based on shared three-character subsequences. Each occurrence is weighted by ``decay``
raised to the number of skipped characters, so a word stays similar to the original after a single
insertion or deletion. The kernel is normalized to 1 for identical words.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

# Characters are hashed to this many symbols. Letters within one alphabet do not collide.
_ALPHABET_SIZE = 128
_NUM_SUBSEQUENCES = _ALPHABET_SIZE**3
_WORD_START, _WORD_END = 0, 1
_ASCII_LETTERS = "0123456789_abcdefghijklmnopqrstuvwxyz"
_FIRST_NON_ASCII_SYMBOL = 2 + len(_ASCII_LETTERS)
_ASCII_SYMBOLS = np.array([2 + _ASCII_LETTERS.find(chr(code)) for code in range(128)])

_MAX_CELLS_PER_BATCH = 100_000


class SubsequenceKernel:
    def __init__(self, decay: float):
        self._decay = decay
        self._occurrences = {}

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between words and landmarks."""
        in_landmarks = np.zeros(_NUM_SUBSEQUENCES, bool)
        for _, keys, _, _ in self._expand(landmarks):
            in_landmarks[keys] = True
        # Index 0 is reserved for subsequences that do not occur in any landmark.
        feature_index = in_landmarks.cumsum() * in_landmarks
        num_features = in_landmarks.sum() + 1
        landmark_features = np.zeros((num_features, len(landmarks)), np.float32)
        for rows, keys, weights, norms in self._expand(landmarks):
            np.add.at(
                landmark_features,
                (feature_index[keys], rows[:, None]),
                weights / norms[:, None],
            )

        gram = np.zeros((len(words), len(landmarks)))
        for rows, keys, weights, norms in self._expand(words):
            for row, ids, norm in zip(rows, feature_index[keys], norms):
                gram[row] = (
                    np.einsum(
                        "i,ij->j", weights[ids > 0], landmark_features[ids[ids > 0]]
                    )
                    / norm
                )
        return gram

    def combine(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Convert a weighted sum of landmarks into a lookup table of subsequence weights."""
        weight_table = np.zeros(_NUM_SUBSEQUENCES, np.float32)
        for rows, keys, weights, norms in self._expand(landmarks):
            contributions = np.outer(coefficients[rows] / norms, weights).astype(
                np.float32
            )
            np.add.at(weight_table, keys.ravel(), contributions.ravel())
        return weight_table

    def evaluate(self, words: Sequence[str], weight_table: np.ndarray) -> np.ndarray:
        """Score words against a table from `combine`. Cost is independent of the landmark count."""
        scores = np.zeros(len(words))
        for rows, keys, weights, norms in self._expand(words):
            scores[rows] = (
                np.einsum("ij,j->i", weight_table.take(keys), weights) / norms
            )
        return scores

    def _expand(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequence keys, weights and norms per batch of same-length words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        hashed = _FIRST_NON_ASCII_SYMBOL + codes % (
            _ALPHABET_SIZE - _FIRST_NON_ASCII_SYMBOL
        )
        encoded = np.where(codes < 128, _ASCII_SYMBOLS[codes % 128], hashed).astype(
            np.int32
        )
        starts = lengths.cumsum() - lengths
        for length in np.unique(lengths).tolist():
            (first, second, third), weights = self._occurrences_in(length + 2)
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                indices, 1 + len(indices) * len(weights) // _MAX_CELLS_PER_BATCH
            ):
                symbols = np.empty((len(rows), length + 2), np.int32)
                symbols[:, 0], symbols[:, -1] = _WORD_START, _WORD_END
                symbols[:, 1:-1] = encoded[starts[rows, None] + np.arange(length)]
                keys = (symbols * _ALPHABET_SIZE**2)[:, first] + (
                    symbols * _ALPHABET_SIZE
                )[:, second]
                yield rows, keys + symbols[:, third], weights, self._norms(symbols)

    def _occurrences_in(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if length not in self._occurrences:
            positions = np.array(list(combinations(range(length), 3))).T
            weights = self._decay ** (positions[2] - positions[0] - 2)
            self._occurrences[length] = positions, weights.astype(np.float32)
        return self._occurrences[length]

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute ``sqrt(K(word, word))`` for each word using the standard recurrence."""
        length = symbols.shape[1]
        gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
        gap_weights = np.where(gaps >= 0, self._decay ** np.abs(gaps), 0).astype(
            np.float32
        )
        by_position = np.ascontiguousarray(symbols.T)
        matches = suffix_kernel = (by_position[:, None] == by_position).astype(
            np.float32
        )
        for _ in range(2):
            partial_sums = (gap_weights @ suffix_kernel.reshape(length, -1)).reshape(
                matches.shape
            )
            suffix_kernel = matches * (gap_weights @ partial_sums)
        return np.sqrt(suffix_kernel.sum(axis=(0, 1)))
