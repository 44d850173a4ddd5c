"""Encode text as token ids using a Hugging Face tokenizer file.

Ids are packed as little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from ledgerloom.llm.batches import WordCache
from ledgerloom.llm.vocabulary import Occurrences

ID_BYTES = 4

# Lowercase Latin-1 letters, which normalisation leaves unchanged.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"


class TextEncoder:
    """Encodes each text in one call, without adding special tokens. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(map(self._encode_one, texts.to_pylist()), pa.binary())

    def _encode_one(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` much faster by encoding each distinct word once.

    Requires a tokenizer that lowercases, drops whitespace and splits punctuation from letters.
    Other tokenizers are rejected.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        self._merge = self._tokenizer.model.tokenize
        self._known = WordCache(self._encode_part)
        sample_text = "Über  the\tLAZY dog's fence, 42 times!?\n"
        if self.encode(pa.array([sample_text]))[0].as_py() != self._encode_one(
            sample_text
        ):
            raise ValueError(
                "this tokenizer does not encode word by word; use TextEncoder"
            )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        words = Occurrences.of(pc.ascii_split_whitespace(texts))
        parts = Occurrences.of(_split_trailing_punctuation(words.words))
        ids = pa.array(
            map(self._known.__getitem__, parts.words.to_pylist()), pa.binary()
        )
        return words.join(parts.join(ids))

    def _encode_part(self, part: str) -> bytes:
        if part.strip(_PLAIN_LETTERS):
            return self._encode_one(part)
        # Plain letters need no normalisation or splitting, so pass them directly to the model.
        return pack_ids(
            [token.id for token in self._merge(part.translate(self._spelling))]
        )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split plain words into lowercase letters and trailing punctuation; leave others intact."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
    lowercased = pc.utf8_lower(words)
    empty_string = pa.scalar("", words.type)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(lowercased, string.punctuation), words)
    suffixes = pc.if_else(
        is_plain, pc.utf8_ltrim(lowercased, _PLAIN_LETTERS), empty_string
    )
    interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    offsets = np.arange(0, 2 * len(words) + 1, 2, dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([stems, suffixes]).take(interleaved_indices)
    )
