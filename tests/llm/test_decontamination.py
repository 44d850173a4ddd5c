"""Test greedy tiling against brute force, and contamination detection on reordered passages."""

import random
from itertools import product

import numpy as np
import pytest

from ledgerloom.llm import joins
from ledgerloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_seed_index,
)
from ledgerloom.llm.tiling import find_greedy_tiles
from ledgerloom.llm.words import splitmix64_mix
from tests.llm.support import make_documents_df, table
from tests.support import collect_sorted_rows

FIRST = "one two three four five"
SECOND = "six seven eight nine ten élf"
THIRD = "red green blue pink grey"
FOURTH = "cat dog cow hen pig ant"
BENCHMARK_ITEM = f"{FIRST} {SECOND} {THIRD} {FOURTH}"


def make_benchmark_df(spark, rows):
    return table(spark, "item_id bigint, text string", rows)


def reference_greedy_tiling(item, document, min_match):
    item, document, tiles = list(item), list(document), []

    def match_length(i, j):
        pairs = zip([*item[i:], None], [*document[j:], None])
        return next(
            offset for offset, (a, b) in enumerate(pairs) if a is None or a != b
        )

    while True:
        start_positions = product(range(len(item)), range(len(document)))
        neg_length, i, j = min(
            [(-match_length(i, j), i, j) for i, j in start_positions], default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = document[j : j - neg_length] = [None] * -neg_length


def test_greedy_tiling_matches_brute_force_with_many_ties():
    rng = random.Random(5)
    for _ in range(200):
        texts = [
            rng.choices([1, 2, 3][: rng.randint(1, 3)], k=rng.randint(0, 22))
            for _ in "ab"
        ]
        hashed = [splitmix64_mix(np.array(tokens, np.uint64)) for tokens in texts]
        min_match = rng.randint(1, 4)
        assert find_greedy_tiles(*hashed, min_match) == reference_greedy_tiling(
            *texts, min_match
        )


@pytest.mark.parametrize("sizes", [(6, 40), (40, 20)])
def test_seed_join_finds_all_matching_pairs(spark, sizes):
    rng = random.Random(6)
    items, texts = (
        [rng.choices("abc", k=rng.randint(3, 20)) for _ in range(n)] for n in sizes
    )
    rows = [
        [(row_id, " ".join(tokens)) for row_id, tokens in enumerate(side)]
        for side in (texts, items)
    ]
    result = find_contamination(
        make_documents_df(spark, rows[0]), make_benchmark_df(spark, rows[1]), 3, 0.6
    )
    actual = {
        (row.doc_id, leak.item_id): leak.coverage
        for row in result.collect()
        for leak in row.leaks
    }
    coverages = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_greedy_tiling(item, text, 3)
        )
        / len(item)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
    }
    assert actual and actual == {
        pair: coverage for pair, coverage in coverages.items() if coverage >= 0.6
    }


def test_shared_instructions_are_excluded_from_seeds_but_count_toward_coverage(spark):
    instruction = "pick the best answer to the question that follows"
    questions = [
        [f"q{item_id}w{position}" for position in range(11)] for item_id in range(50)
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (n, " ".join([instruction, *question]))
            for n, question in enumerate(questions)
        ],
    )
    seed_index = build_seed_index(
        benchmark_df.selectExpr("item_id as key", "text"), 5, 0.5
    )
    assert seed_index.groupBy("seed").count().filter("count > 1").isEmpty()

    texts = [
        instruction,
        f"{instruction} {questions[7][0]}",
        " ".join([*questions[9][3:8], "so", instruction]),
        " ".join(questions[9][:9]),
    ]
    result = find_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    ).collect()
    actual = {
        (row.doc_id, leak.item_id): leak.coverage
        for row in result
        for leak in row.leaks
    }
    assert actual == {(1, 7): 10 / 20, (2, 9): 14 / 20}


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_drops_reordered_passages_and_keeps_clean_edge_case_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    clean = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, f"{FIRST} so " * 9),
        (4, "too short"),
    ]
    clean += [(5, f"{FIRST} and {THIRD}")] * 2
    contaminated = [
        (None, BENCHMARK_ITEM),
        (4, f"{FOURTH}. Then {THIRD}; {FIRST}?"),
        (6, f"“{SECOND.upper()}” — {FIRST.replace(' ', ', ')}"),
        (7, "filler " * 200_000 + BENCHMARK_ITEM),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (1, None), (2, "too short")],
    )
    corpus = make_documents_df(spark, clean + contaminated)
    result = drop_contaminated(corpus, benchmark_df)
    assert result.columns == corpus.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == clean


def test_ranks_leaks_by_coverage_and_handles_empty_tables(spark):
    corpus = make_documents_df(spark, [(1, f"x {SECOND} {FIRST}")])
    benchmark_df = make_benchmark_df(
        spark, [(3, BENCHMARK_ITEM), (9, FIRST), (8, SECOND), (8, SECOND)]
    )
    leaks = find_contamination(corpus, benchmark_df).first().leaks
    assert [(leak.item_id, leak.coverage) for leak in leaks] == [
        (8, 1),
        (9, 1),
        (3, 0.5),
    ]
    assert [tuple(tile) for tile in leaks[2].tiles] == [(5, 1, 6), (0, 7, 5)]
    assert collect_sorted_rows(
        find_contamination(corpus, make_benchmark_df(spark, []))
    ) == [(1, [])]
    assert (
        collect_sorted_rows(
            find_contamination(make_documents_df(spark, []), benchmark_df)
        )
        == []
    )
