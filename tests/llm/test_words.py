"""Tests for word and n-gram hashing and the broadcast join helper."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import joins, words
from ledgerloom.session import changed_settings

BYTE_FRAGMENTS = [
    b" ",
    b"\t",
    b"\x0b",
    b"a",
    b"A",
    b"-",
    b"\x00",
    b"\x1c",
    b"abcdefgh",
    "É".encode(),
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=25).map(b"".join), max_size=6
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    TEXTS_STRATEGY,
    st.sampled_from([words.WHITESPACE_SPLIT_TABLE, words.PUNCTUATION_SPLIT_TABLE]),
    st.integers(1, 3),
)
def test_hashes_match_if_and_only_if_ngrams_match(texts, split_table, ngram_size):
    tokenized = [words.split_words(text, split_table) for text in texts]
    ngrams = [
        [
            tuple(tokens[i : i + ngram_size])
            for i in range(max(len(tokens) - ngram_size + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    hashed = words.ngram_hashes(
        words.hash_texts(texts, split_table), ngram_size, keep_short=True
    )
    all_ngrams = sum(ngrams, [])
    hashes = hashed.values.tolist()
    assert words.count_words(texts, split_table).tolist() == list(map(len, tokenized))
    assert hashed.sizes.tolist() == list(map(len, ngrams))
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_lowercasing_and_splitting_apply_only_to_ascii():
    text = "CC-BY\x0cÉté\xa0x_1\x1cy".encode()
    assert words.split_words(text, words.WHITESPACE_SPLIT_TABLE) == [
        b"cc-by",
        "Été\xa0x_1\x1cy".encode(),
    ]
    assert words.split_words(text, words.PUNCTUATION_SPLIT_TABLE)[2:] == [
        "Été\xa0x".encode(),
        b"1",
        b"y",
    ]


def test_ranges_are_concatenated_in_order():
    assert words.concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        0,
        1,
        2,
    ]


def test_join_side_is_broadcast_only_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expect_broadcast in [(10, True), (100, False)]:
            spark.range(5).join(
                joins.checkpoint_and_broadcast_if_small(spark.range(row_count)), "id"
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
