"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text. The Viterbi algorithm then tracks
only the best score and its token count at each position, with no lattice or backpointers.
"""

import heapq
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerloom.llm.batches import WordCache, batch_udf, select_texts
from ledgerloom.llm.vocabulary import VOCABULARY_BYTES, Occurrences

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

_NUM_PAIR_SLOTS = 2**20


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary mapping pieces to log probabilities.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as one token. ``normalizer`` is a serialized SentencePiece
    model used to normalize text before segmentation. If it is None, spaces are replaced with
    `SPACE` and non-empty text is prefixed with `SPACE`.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load pieces and scores from a SentencePiece model file.

        Segmentation maximizes the total score regardless of the model's algorithm, so a BPE model
        yields the counts of a unigram tokenizer with the same vocabulary, not BPE counts.
        """
        proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in ids if not any(check(i) for check in special_token_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, ids)), proto)


class PieceCounter:
    """Counts tokens in the highest-scoring segmentation, summing scores in double precision.

    Tie-breaking matches SentencePiece and Hugging Face tokenizers: among equal-scoring paths to a
    position, the longest final piece is preferred, and unknown characters have the lowest priority.
    """

    def __init__(self, model: UnigramModel):
        self._automaton = ahocorasick.Automaton()
        for piece, score in model.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in model.scores if len(piece) == 1}
        self._unknown_score = min(model.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._normalize = _build_normalizer(model)
        self._known = np.zeros(sys.maxunicode + 1, bool)
        self._known[list(map(ord, self._alphabet))] = True
        self._counts = WordCache(self._viterbi)
        self._inner_pairs = np.zeros(_NUM_PAIR_SLOTS, bool)
        self._inner_pairs[
            _hash_character_pairs(_to_code_points("\0".join(model.scores)))
        ] = True

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        batches = batched(map(self._normalize, texts.to_pylist()), 256)
        segments = Occurrences.of(pa.concat_arrays(list(map(self._stretches, batches))))
        counts = np.fromiter(
            map(self._counts.__getitem__, segments.words.to_pylist()), np.int64
        )
        return pa.array(segments.reduce(np.add, counts, 0))

    def _stretches(self, texts: Sequence[str]) -> pa.ListArray:
        """Split texts at guaranteed token boundaries: between characters never adjacent in a piece.

        These include word boundaries, so most segments repeat. Unknown-character runs stay intact.
        """
        joined = "".join(texts)
        codes = _to_code_points(joined)
        utf8 = joined.encode()
        is_known = self._known[codes]
        splits = np.ones(len(codes) + 1, bool)
        splits[1:-1] = ~self._inner_pairs[_hash_character_pairs(codes)] & (
            is_known[1:] | is_known[:-1]
        )
        text_starts = np.cumsum([0, *map(len, texts)])
        splits[text_starts] = True
        splits = np.flatnonzero(splits)

        char_offsets = np.flatnonzero(
            np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80
        )
        segment_offsets = pa.py_buffer(char_offsets[splits].astype(np.int32))
        segments = pa.StringArray.from_buffers(
            len(splits) - 1, segment_offsets, pa.py_buffer(utf8)
        )
        list_offsets = np.searchsorted(splits, text_starts).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, segments)

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        # Matches are ordered by end position, then longest first, so strict `>` preserves tie-breaking.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown_characters(text), key=itemgetter(0)
            )
        unknown_run_end = -1
        for last_index, (length, score, num_tokens) in matches:
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = int(start != unknown_run_end)
                    unknown_run_end = end
                best_scores[end] = score
                counts[end] = counts[start] + num_tokens
        return counts[-1]

    def _unknown_characters(self, text: str):
        for position, character in enumerate(text):
            if character not in self._alphabet:
                num_tokens = len(character.encode()) if self._byte_fallback else None
                yield position, (1, self._unknown_score, num_tokens)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_character_pairs(codes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. A collision only causes a missed split."""
    return (codes[:-1] << 10 ^ codes[1:]) & _NUM_PAIR_SLOTS - 1


def _build_normalizer(model: UnigramModel) -> Callable[[str], str]:
    if model.normalizer is None:
        return lambda text: text and SPACE + text.replace(" ", SPACE)
    return sentencepiece.SentencePieceProcessor(model_proto=model.normalizer).normalize


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, in a single pass with no shuffle.

    Text is never truncated; null or empty text has 0 tokens. Null and duplicate ids pass through,
    and empty input returns an empty result.
    """
    # The broadcast size depends only on the vocabulary, not on the corpus.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def make_counter():
        return PieceCounter(UnigramModel(**broadcast_model.value)).count

    n_tokens = batch_udf(make_counter, "bigint", VOCABULARY_BYTES)("text")
    return select_texts(documents).select("doc_id", n_tokens.alias("n_tokens"))
