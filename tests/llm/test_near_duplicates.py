"""Test SuperMinHash against the published algorithm, and grouping against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgerloom.llm import joins
from ledgerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerloom.llm.superminhash import compute_signatures
from ledgerloom.llm.union_find import find_link_roots
from ledgerloom.llm.words import GOLDEN_RATIO_64, Ragged, splitmix64_mix
from tests.llm.support import make_documents_df, words
from tests.support import collect_sorted_rows


def reference_signature(elements, num_slots):
    """Compute a SuperMinHash signature with a full shuffle per element and no early stopping."""
    signature = [2**64 - 1] * num_slots
    for element in elements.tolist():
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            random_bits = int(
                splitmix64_mix(
                    np.array(
                        [(element + (rank + 1) * GOLDEN_RATIO_64) % 2**64], np.uint64
                    )
                )[0]
            )
            swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def reference_duplicate_groups(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            groups[a] != groups[b]
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(rng, original, num_edits):
    text = list(original)
    for position in rng.sample(range(len(text)), num_edits):
        text[position] = f"new{rng.randrange(4)}"
    return text


def test_early_stopping_preserves_signatures():
    rng = np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in (1, 0, 2, 5, 40, 200)]
    assert compute_signatures(Ragged.of(sets), 16).tolist() == [
        reference_signature(elements, 16) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (1500, 40), np.uint64)
    left, right = (
        compute_signatures(Ragged.of(subset), 64)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 64)


@pytest.mark.parametrize("links_per_task", [1000, 15])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    links = spark.range(40).selectExpr("id + 1 AS a", "id AS b").filter("b != 29")
    expected = [(node, 0 if node < 30 else 30) for node in range(1, 41) if node != 30]
    assert collect_sorted_rows(find_link_roots(links, links_per_task)) == expected


@pytest.mark.parametrize(
    ("likeness", "broadcast_bytes"),
    [
        (SimilarityConfig(), joins.MAX_BROADCAST_BYTES),
        (SimilarityConfig(bands=12, band_slots=1), 0),
    ],
)
def test_duplicate_groups_match_brute_force(
    spark, monkeypatch, likeness, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(7)
    original = words(rng, 90)
    shared_prefix = words(rng, 50)
    window_source = words(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    texts += [shared_prefix + words(rng, rng.randint(6, 25)) for _ in range(80)]
    texts += [window_source[start : start + 60] for start in range(0, 140, 7)]
    rng.shuffle(texts)
    texts = [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "é",
        "É",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "b c d e f g h i"]
    result = group_near_duplicates(make_documents_df(spark, enumerate(texts)), likeness)
    assert collect_sorted_rows(result) == reference_duplicate_groups(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = " ".join(map(str, range(150_000)))
    expected = [(None, "same"), (1, None), (2, None), (3, "same"), (5, long_text)]
    corpus = make_documents_df(
        spark,
        [*expected, (3, "same"), (4, "SAME"), (4, "SAME"), (6, f"{long_text} more")],
    )
    result = drop_near_duplicates(corpus)
    assert result.columns == corpus.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected
