"""Test quality scoring, including gains from co-training on unlabelled documents."""

import random

import numpy as np
import pytest

from ledgerloom.llm.learning import (
    clean_binary_labels,
    fit_logistic,
    sample_per_class,
    sigmoid,
)
from ledgerloom.llm.quality import (
    CoTrainingConfig,
    co_train,
    featurize_documents,
    drop_low_quality,
    score_quality,
)
from ledgerloom.sources.scratch import stage
from tests.llm.support import make_documents_df, make_labels_df, random_text, table
from tests.support import collect_sorted_rows


def test_logistic_regression_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [1.0, -0.5] - 2)
    weights, intercept = fit_logistic(features, labels.astype(int), ridge=0.01)
    assert [*weights, intercept] == pytest.approx([1.0, -0.5, -2], abs=0.1)


def test_sampling_caps_class_size_and_keeps_all_minority_rows(spark):
    labels_df = spark.range(5000).selectExpr("id AS doc_id", "int(id < 7) AS label")
    counts = sample_per_class(labels_df, ["label"], 50).groupBy("label").count()
    assert collect_sorted_rows(counts) == [(0, 50), (1, 7)]


def test_content_view_learns_unlabelled_spam_pattern_from_metadata_view(spark):
    rng, rows = random.Random(11), []

    def add_documents(count, source, transform=str):
        start_id = len(rows)
        rows.extend(
            (start_id + n, transform(random_text(rng, 8)), source) for n in range(count)
        )
        return range(start_id, len(rows))

    def corrupt_text(text):
        return text.replace("e", "#")

    labels = [(doc_id, 1) for doc_id in add_documents(200, "journal")]
    labels += [(doc_id, 0) for doc_id in add_documents(200, "spam", str.swapcase)]
    add_documents(150, "journal")
    add_documents(150, "spam", corrupt_text)
    clean_ids = add_documents(30, "blog")
    corrupted_ids = add_documents(30, "blog", corrupt_text)
    corpus = featurize_documents(
        table(spark, "doc_id bigint, text string, source string", rows), ["source"]
    )
    corpus = stage(
        corpus.join(
            clean_binary_labels(make_labels_df(spark, labels)), "doc_id", "left"
        )
    )

    def compute_content_scores(exchanges):
        """Train with blog texts and labels held out, then score all rows with the content view."""
        model = co_train(
            corpus.filter(f"doc_id < {clean_ids[0]}"),
            CoTrainingConfig(exchanges=exchanges),
        )
        return np.array(
            collect_sorted_rows(corpus.select("doc_id", model.probabilities()[0]))
        )[:, 1]

    baseline_scores = compute_content_scores(0)
    co_trained_scores = compute_content_scores(2)
    assert (baseline_scores[corrupted_ids] < 0.5).mean() < 0.2
    assert (co_trained_scores[corrupted_ids] < 0.5).all() and (
        co_trained_scores[clean_ids] > 0.5
    ).all()


def test_handles_edge_case_rows(spark):
    rng = random.Random(12)
    high_quality = [
        (doc_id, random_text(rng, rng.randint(2, 60))) for doc_id in range(60)
    ]
    low_quality = [
        (100 + i, "buy buy BUY!!! " * rng.randint(5, 200)) for i in range(30)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in high_quality + low_quality]
    labels += [labels[0], (None, 0), (200, 1), (202, None), (999, 1)]
    expected = [
        (None, high_quality[1][1]),
        high_quality[0],
        *high_quality,
        (202, random_text(rng, 5000)),
    ]
    corpus = make_documents_df(
        spark,
        [*expected, *low_quality, (None, low_quality[0][1]), (200, None), (201, " ")],
    )
    result = drop_low_quality(
        corpus, make_labels_df(spark, labels), CoTrainingConfig(exchanges=1)
    )
    assert result.columns == corpus.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected


def test_non_null_text_gets_neutral_score_when_a_class_is_missing(spark):
    scores = score_quality(
        make_documents_df(spark, [(1, "text"), (2, None)]),
        make_labels_df(spark, [(1, 0)]),
    )
    assert collect_sorted_rows(scores) == [(1, 0.5, 0.5, 0.5), (2, 0, 0, 0)]
