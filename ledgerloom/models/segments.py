"""Segment holders with k-means on their share of spending in each category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import spending_rows
from ledgerloom.functions.money import safe_divide, total
from ledgerloom.operators.clustering import k_means
from ledgerloom.operators.ranking import argmax_name
from ledgerloom.sources.scratch import checkpoint

NUM_SEGMENTS = 5


def holder_segments(ledger: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each holder's top category, segment, and distance from the segment's centroid."""
    profiles = checkpoint(_build_spending_profiles(ledger))
    segment, distance = k_means(profiles, "shares", num_segments)
    return profiles.withColumns({"segment": segment, "distance": distance}).drop(
        "shares"
    )


def _build_spending_profiles(ledger: DataFrame) -> DataFrame:
    """Return each holder's ``top_category`` and a map of ``shares`` of categorised spending."""
    category_totals = (
        spending_rows(ledger)
        .filter(F.col("issuer_category").isNotNull())
        .groupBy("holder_id", "category")
        .agg(total("spend").alias("spend"))
    )
    share = safe_divide(
        F.col("spend"), F.sum("spend").over(Window.partitionBy("holder_id"))
    )
    return (
        category_totals.withColumn("share", share)
        .groupBy("holder_id")
        .agg(
            argmax_name("category", "spend").alias("top_category"),
            F.map_from_entries(F.collect_list(F.struct("category", "share"))).alias(
                "shares"
            ),
        )
    )
