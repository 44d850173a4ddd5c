"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.words import RollingHash


class Tile(NamedTuple):
    """A span of words shared by an item and a document. Positions are zero-based word offsets."""

    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A word sequence with a mask marking the words already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hashes = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of fully unmarked windows of the given length."""
        marked_cumsum = np.concatenate([[0], self.marked.cumsum()])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.at(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def find_greedy_tiles(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Greedily tile two sequences of word hashes with matching spans, longest first.

    Tiles never overlap and are at least ``min_match`` words long. Ties are broken by earliest
    position in the item, then by earliest position in the document.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(document)

    def has_no_match(length: int) -> bool:
        item_hashes = set(item_seq.free_windows(length)[1].tolist())
        return item_hashes.isdisjoint(doc_seq.free_windows(length)[1].tolist())

    tiles = []
    lengths = range(min_match, min(len(item), len(document)) + 1)
    while not item_seq.marked.all() and (
        cutoff := bisect_left(lengths, True, key=has_no_match)
    ):
        tiles += _mark_matches(item_seq, doc_seq, lengths[cutoff - 1])
        lengths = lengths[: cutoff - 1]
    return tiles


def _mark_matches(
    item: _MarkedSequence, document: _MarkedSequence, length: int
) -> list[Tile]:
    doc_starts, doc_hashes = document.free_windows(length)
    tiles = []
    for item_start, item_hash in zip(*item.free_windows(length)):
        if not item.is_free(item_start, length):
            continue
        for doc_start in doc_starts[doc_hashes == item_hash]:
            item_span = slice(item_start, item_start + length)
            doc_span = slice(doc_start, doc_start + length)
            is_unmarked = document.is_free(doc_start, length)
            if is_unmarked and np.array_equal(
                item.words[item_span], document.words[doc_span]
            ):
                item.marked[item_span] = document.marked[doc_span] = True
                tiles.append(Tile(int(item_start), int(doc_start), length))
                break
    return tiles
