"""Dictionary encoding of tokenized texts, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import concat_ranges

# Bytes of text that share one vocabulary. Larger values save work but use more worker memory.
VOCABULARY_BYTES = 8 * 1024**2


class Occurrences(NamedTuple):
    """Encoded texts: the distinct ``words``, each occurrence's index and each text's word count."""

    words: pa.Array
    indexes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.ListArray) -> "Occurrences":
        """Dictionary-encode texts given as lists of words."""
        encoded = texts.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            texts.value_lengths().to_numpy(),
        )

    def expand(self, parts: "Occurrences") -> "Occurrences":
        """Replace each word with its parts. ``parts`` holds one text per vocabulary word."""
        counts = parts.sizes[self.indexes]
        positions = concat_ranges(
            (parts.sizes.cumsum() - parts.sizes)[self.indexes], counts
        )
        return Occurrences(
            parts.words, parts.indexes[positions], self.reduce(np.add, parts.sizes, 0)
        )

    def join(self, values: pa.Array) -> pa.Array:
        """Concatenate the per-word string or binary ``values`` for each text."""
        offsets = np.r_[0, self.sizes.cumsum()].astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, values.take(self.indexes))
        return pc.binary_join(lists, pa.scalar("", values.type))

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, fill_value: float
    ) -> np.ndarray:
        """Aggregate the per-word ``values`` for each text, using ``fill_value`` for empty texts."""
        is_nonempty = self.sizes > 0
        starts = self.sizes.cumsum() - self.sizes
        reduced = ufunc.reduceat(values[self.indexes], starts[is_nonempty])
        result = np.full(len(self.sizes), fill_value, reduced.dtype)
        result[is_nonempty] = reduced
        return result
