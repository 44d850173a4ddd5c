"""Test string kernel correctness and classifier generalization. All insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.string_kernel import SubsequenceKernel
from ledgerloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_words,
)
from tests.llm.support import make_documents_df, make_labels_df, random_text, words
from tests.support import collect_sorted_rows

INSULTS = ["snarkwit", "clodpole", "dümmling"]


def reference_kernel(left, right, decay):
    def compute_features(word):
        weights = Counter()
        for (start, a), (_, b), (end, c) in combinations(enumerate(f"^{word}$"), 3):
            weights[a, b, c] += decay ** (end - start - 2)
        norm = math.hypot(*weights.values())
        return {key: value / norm for key, value in weights.items()}

    right_features = compute_features(right)
    return sum(
        value * right_features.get(key, 0)
        for key, value in compute_features(left).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on single sentences and longer documents, each with at most one toxic sentence."""
    rng, rows, labels = random.Random(9), [], []
    for doc_id in range(400):
        sentence = words(rng, 7)
        is_toxic = doc_id % 4 == 0
        if is_toxic:
            sentence.insert(rng.randrange(8), rng.choice(INSULTS))
        rows.append(
            (doc_id, f"{random_text(rng, 3 * (doc_id % 3))} {' '.join(sentence)}.")
        )
        labels.append((doc_id, int(is_toxic)))
    rows += [
        rows[0],
        (None, "snarkwit"),
        (900, None),
        (901, "clodpole"),
        (902, "clodpole"),
    ]
    labels += [
        labels[0],
        (None, 0),
        (900, 1),
        (901, None),
        (902, 0),
        (902, 1),
        (903, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels), landmarks=128
    )


def test_gram_matrix_and_weighted_sum_match_reference():
    sample_words = [
        "a",
        "aaaa",
        "banana",
        "bandana",
        "idiot",
        "id1iot",
        "größe",
        "слово",
        "x" * 24,
    ]
    kernel = SubsequenceKernel(0.6)
    weights = np.arange(5) - 1.5
    expected = np.array(
        [[reference_kernel(a, b, 0.6) for b in sample_words[1:6]] for a in sample_words]
    )
    assert np.allclose(
        kernel.gram(sample_words, sample_words[1:6]), expected, atol=1e-5
    )
    weighted_sums = kernel.evaluate(
        sample_words, kernel.combine(sample_words[1:6], weights)
    )
    assert np.allclose(weighted_sums, expected @ weights, atol=1e-5)


def test_merges_word_fragments_only_within_a_document():
    result = extract_words(pa.array(["", "Ox,COW a b", "c d e! ...", "y" * 30 + "z"]))
    flat_words = result.words.take(result.indexes).to_pylist()
    assert result.sizes.tolist() == [0, 5, 3, 2]
    assert flat_words == [
        "ox",
        "cow",
        "oxcow",
        "a",
        "b",
        "cde",
        "d",
        "e",
        "y" * 24,
        "y" * 18 + "z",
    ]


def test_flags_obfuscated_insults_but_not_unseen_clean_text(spark, model):
    rng = random.Random(10)
    obfuscated_insults = [
        "SNARKWIT!",
        "snaarkwit",
        "snark7wit",
        "s n a r k w i t",
        "c.l.o.d.p.o.l.e",
    ]
    obfuscated_insults += ["clodxpole", "clodple", "dümmmling"]
    toxic = [
        f"{random_text(rng, 3)} vovo {insult} vovo {random_text(rng, 3)}"
        for insult in obfuscated_insults
    ]
    toxic.append(random_text(rng, 50) * 700 + " clodpole")
    clean = [random_text(rng, 20) for _ in range(100)]
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, enumerate(toxic + clean)), model)
    )
    assert [score >= 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_handles_edge_case_rows(spark, model):
    clean = [(None, "bade"), (1, None), (2, ""), (3, "?!"), (3, "?!")]
    corpus = make_documents_df(spark, [*clean, (None, "snarkwit"), (3, "snarkwit")])
    assert [
        row for row in collect_sorted_rows(score_toxicity(corpus, model)) if row[1] == 0
    ] == [(doc_id, 0) for doc_id, _ in clean[1:]]
    assert drop_toxic(corpus, model).columns == corpus.columns
    assert (
        collect_sorted_rows(drop_toxic(corpus, model).select("doc_id", "text")) == clean
    )
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


@pytest.mark.parametrize("marks", [[], [(1, 1)]])
def test_drops_no_documents_when_a_class_is_missing(spark, marks):
    corpus = make_documents_df(spark, [(1, "snarkwit")])
    assert (
        drop_toxic(corpus, fit_toxicity(corpus, make_labels_df(spark, marks))).count()
        == 1
    )
