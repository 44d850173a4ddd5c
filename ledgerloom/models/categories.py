"""Purchase category prediction based on the payee.

Payees seen in training get their most common category. Unseen payees are classified by naive Bayes
over the words in their name, so a new "... Pharmacy" is categorized like known pharmacies. Both
parts of the model are tables that grow with the data and are applied with joins.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.categories import (
    count_category_votes,
    get_most_common_category,
)
from ledgerloom.analysis.totals import spending_rows
from ledgerloom.concurrency import run_together
from ledgerloom.operators.balancing import salted_join
from ledgerloom.operators.ranking import argmax_name
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

RECENT_DAYS = 90

# Weight given to the overall word frequencies when smoothing each category's frequencies.
_SMOOTHING = 0.1


def predict_recent_categories(
    ledger: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Predict spending categories for the ledger's last ``recent_days``, training on earlier rows.

    Accuracy is measured on the recent rows that already have a category, and is logged.
    """
    max_date = ledger.agg(F.max("txn_date")).first()[0]
    is_recent = F.col("txn_date") > F.date_sub(F.lit(max_date), recent_days)
    spending = spending_rows(ledger)
    recent = spending.filter(is_recent).select("entry_id", "payee", "issuer_category")
    recent, votes = run_together(
        ledger.sparkSession,
        lambda: checkpoint(recent),
        lambda: checkpoint(count_category_votes(spending.filter(~is_recent)).dropna()),
    )
    actual = F.col("known_category")
    predicted = F.col("predicted_category")
    predictions, metrics = checkpoint_with_metrics(
        salted_join(
            recent, categorize(recent.select("payee").distinct(), votes), ["payee"]
        ).select(
            "entry_id",
            F.col("issuer_category").alias("known_category"),
            F.col("category").alias("predicted_category"),
        ),
        labelled=F.count(actual),
        right=F.count_if(actual == predicted),
    )
    if metrics["labelled"]:
        accuracy = metrics["right"] / metrics["labelled"]
        log.info(
            "category accuracy %.4f on %d labelled recent rows",
            accuracy,
            metrics["labelled"],
        )
    return predictions


def categorize(payees: DataFrame, votes: DataFrame) -> DataFrame:
    """Predict a ``category`` for each distinct ``payee`` from `count_category_votes` output."""
    known_payees = checkpoint(get_most_common_category(votes).drop("votes"))
    predictions = _predict_from_words(
        payees.join(known_payees, "payee", "left_anti"), known_payees
    )
    category_totals = votes.groupBy("category").agg(F.sum("votes").alias("votes"))
    fallback = category_totals.agg(argmax_name("category", "votes")).scalar()
    return payees.join(known_payees.unionByName(predictions), "payee", "left").select(
        "payee", F.coalesce("category", fallback).alias("category")
    )


def accuracy_by_category(predictions: DataFrame) -> DataFrame:
    """Compute row counts, recall and precision per category over the labelled rows."""
    labelled = predictions.filter(F.col("known_category").isNotNull())
    confusion_counts = labelled.groupBy("known_category", "predicted_category").count()
    is_correct = F.col("known_category") == F.col("predicted_category")
    unpivoted = confusion_counts.withColumn("is_right", is_correct).unpivot(
        ["count", "is_right"],
        ["known_category", "predicted_category"],
        "side",
        "category",
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_known = F.col("side") == "known_category"
    return (
        unpivoted.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            count_where(is_known).alias("known_rows"),
            count_where(~is_known).alias("predicted_rows"),
            count_where(is_known & F.col("is_right")).alias("right_rows"),
        )
        .withColumn("recall", F.try_divide("right_rows", "known_rows"))
        .withColumn("precision", F.try_divide("right_rows", "predicted_rows"))
    )


def _predict_from_words(payees: DataFrame, known_payees: DataFrame) -> DataFrame:
    """Predict the most likely ``category`` for each payee that shares a word with a known payee.

    Each known payee counts once regardless of its transaction count, because new payees resemble
    the long tail of rare payees more than the few large chains.
    """
    word_counts, metrics = checkpoint_with_metrics(
        _explode_words(known_payees).groupBy("word", "category").count(),
        words=F.sum("count"),
    )
    category_totals = word_counts.groupBy("category").agg(
        F.sum("count").alias("of_category")
    )
    overall_rate = F.sum("count").over(Window.partitionBy("word")) / F.lit(
        metrics["words"]
    )
    lift = F.col("count") / F.col("of_category") / overall_rate
    # With this smoothing, a word has the same weight in every category where it never occurs,
    # so only observed (word, category) pairs need a row.
    model = word_counts.join(category_totals, "category").select(
        "word",
        "category",
        F.log("of_category").alias("prior"),
        F.log1p(lift * (1 - _SMOOTHING) / _SMOOTHING).alias("evidence"),
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(F.max("prior") + F.sum("evidence"), 9)
    return (
        salted_join(checkpoint(_explode_words(payees)), model, ["word"])
        .groupBy("payee", "category")
        .agg(score.alias("score"))
        .groupBy("payee")
        .agg(argmax_name("category", "score").alias("category"))
    )


def _explode_words(payees: DataFrame) -> DataFrame:
    words = F.regexp_extract_all("payee", F.lit(r"[\p{L}\p{N}]+"), 0)
    return payees.withColumn("word", F.explode(F.array_distinct(words)))
