"""Test that Hamming nearest-neighbor search exactly matches a brute-force search."""

import random

import pytest

from ledgerloom.llm.hamming_search import find_nearest_codes, binarize_by_sign
from tests.llm.support import table
from tests.support import collect_sorted_rows


def make_codes_df(spark, rows):
    return table(spark, "id bigint, code binary", rows)


def reference_nearest_neighbors(queries, corpus, k):
    for query_id, query_code in queries:
        distances = [
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), row_id)
            for row_id, code in corpus
        ]
        for rank, (distance, neighbor_id) in enumerate(sorted(distances)[:k], 1):
            yield query_id, rank, neighbor_id, distance


@pytest.mark.parametrize(("segment_bits", "block_rows"), [(None, 16_384), (16, 100)])
def test_nearest_neighbors_match_brute_force(spark, segment_bits, block_rows):
    rng = random.Random(8)
    codes = [rng.randbytes(4) for _ in range(1200)]
    codes += [b"same"] * 300 + [b"ho" + rng.randbytes(2) for _ in range(500)]
    rng.shuffle(codes)
    corpus = list(enumerate(codes))
    input_dfs = make_codes_df(spark, corpus[::20]), make_codes_df(spark, corpus)
    result = find_nearest_codes(
        *input_dfs, 32, k=5, segment_bits=segment_bits, block_rows=block_rows
    )
    assert collect_sorted_rows(result) == list(
        reference_nearest_neighbors(corpus[::20], corpus, 5)
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    valid_rows = [(1, b"\x00\x00"), (2, b"\x01\x03")]
    codes_df = make_codes_df(
        spark,
        [
            *valid_rows,
            *valid_rows,
            (None, b"\x00\x00"),
            (3, None),
            (4, b""),
            (5, b"abc"),
        ],
    )
    assert collect_sorted_rows(find_nearest_codes(codes_df, codes_df, 16)) == list(
        reference_nearest_neighbors(valid_rows, valid_rows, 10)
    )
    assert (
        collect_sorted_rows(find_nearest_codes(codes_df, make_codes_df(spark, []), 16))
        == []
    )
    assert (
        collect_sorted_rows(find_nearest_codes(make_codes_df(spark, []), codes_df, 16))
        == []
    )


def test_binarize_by_sign_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, 0.0, 0.5, None, float("nan"), 2.0], [1.0] * 9, [], None]
    vectors_df = table(spark, "id bigint, vector array<float>", enumerate(vectors))
    actual = collect_sorted_rows(vectors_df.select("id", binarize_by_sign("vector", 8)))
    assert [code for _, code in actual] == [bytes([0b10010010]), b"\xff", b"\x00", None]
