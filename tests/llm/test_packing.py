"""Test that sequence packing round-trips token IDs exactly and uses best-fit bin packing."""

import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from ledgerloom.llm import packing, queries
from ledgerloom.llm.encoding import TextEncoder, WordEncoder, pack_ids
from tests.llm.support import make_documents_df
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


def reference_best_fit(lengths, capacity, max_open_bins):
    bins, next_bin_id = [], 0
    for length in lengths:
        candidates = [open_bin for open_bin in bins if open_bin[1] + length <= capacity]
        if candidates:
            bins.remove(target_bin := max(candidates, key=lambda open_bin: open_bin[1]))
        else:
            if len(bins) == max_open_bins and length < capacity:
                bins.remove(max(bins, key=lambda open_bin: open_bin[1]))
            target_bin = (next_bin_id, 0)
            next_bin_id = next_bin_id + 1
        if target_bin[1] + length < capacity:
            bins.append((target_bin[0], target_bin[1] + length))
        yield target_bin


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("limit", [1, 2, 7])
def test_bitset_best_fit_matches_linear_search(limit):
    lengths = random.Random(limit).choices(range(1, 21), k=2000)
    bins = packing.OpenBins(20, limit)
    assert list(map(bins.place, lengths)) == list(
        reference_best_fit(lengths, 20, limit)
    )


def test_closes_fullest_bin_first():
    bins = packing.OpenBins(10, 2)
    assert list(map(bins.place, [6, 9, 7, 1])) == [(0, 0), (1, 0), (2, 0), (2, 7)]


def test_word_encoder_matches_text_encoder(path):
    parts = [
        *"aZÉßÿµİΣ'.$<|7 \t\n\x0b\x1c\x85\xa0́ 🎁语\0",
        "'s",
        "The",
        "<|endoftext|>",
    ]
    rng = random.Random(2)
    texts = pa.array(
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)
    )
    tokenizer_json = Path(path).read_text()
    assert WordEncoder(tokenizer_json).encode(texts) == TextEncoder(
        tokenizer_json
    ).encode(texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Path(queries.tokenizer_path("byte_bpe_50k.json")).read_text())


def test_edge_case_rows_round_trip_across_multiple_streams(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "MIN_DOCUMENTS_PER_STREAM", 1)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
    ]
    rows += [(5, "a " * 16), (6, "Long, long text. " * 3000)]
    pieces = packing.pack_documents(
        make_documents_df(spark, rows), path, end_id=0, capacity=16
    ).collect()

    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = range(0, len(token_ids), 16)
        expected += [
            (doc_id, start // 16, start, pack_ids(token_ids[start : start + 16]))
            for start in starts
        ]
    actual = [(row.doc_id, row.piece, row.start, bytes(row.ids)) for row in pieces]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 2
    count_gapless_sequences(pieces, 16)
    assert (
        collect_sorted_rows(
            packing.pack_documents(make_documents_df(spark, []), path, end_id=0)
        )
        == []
    )


def test_sequence_count_is_near_optimal_for_realistic_documents(
    spark, small_tables, path
):
    pieces = queries.packed_sequences(spark, small_tables).collect()
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert count_gapless_sequences(pieces, 2048) <= min_sequences + 1

    tokenizer = tokenizers.Tokenizer.from_file(path)
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    token_ids = {row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 0] for row in rows}
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(token_ids[piece.doc_id][piece.start :][:2048])
        )
