"""Approximate aggregates across all holders using mergeable sketches.

Each query scans the ledger once and shuffles only the sketches.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import get_spending_rows_with_payee, spending_rows
from ledgerloom.functions.money import AMOUNT_TYPE

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# An HLL sketch with 2 ** 14 registers has a standard error of 0.8%.
_DISTINCT_SKETCH_LG_K = 14
# A frequent-items sketch of this size has a count error of at most 0.022% of all rows.
_MAX_TRACKED_PAYEES = 12_000
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 512


def estimate_spend_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of spend per category and month.

    The sketch stores integer cents, so each estimate is an actual transaction amount.
    """
    cents = (F.col("spend") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE)
    partial_sketches = (
        spending_rows(ledger)
        .withColumn("group", _get_merge_group_id())
        .groupBy("category", "month_start", "group")
        .agg(F.count("*").alias("txn_count"), sketch.alias("sketch"))
    )
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = partial_sketches.groupBy("category", "month_start").agg(
        F.sum("txn_count").alias("txn_count"),
        F.kll_sketch_get_quantile_bigint(merged, F.lit(list(QUANTILES.values()))).alias(
            "cents"
        ),
    )
    quantile_columns = {
        name: (F.col("cents")[index].cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)
        for index, name in enumerate(QUANTILES)
    }
    return estimates.withColumns(quantile_columns).drop("cents")


def estimate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct holders and payees per category, monthly and all-time (null month)."""
    partial_sketches = (
        get_spending_rows_with_payee(ledger)
        .withColumn("group", _get_merge_group_id())
        .groupBy("category", "month_start", "group")
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("holder_id", _DISTINCT_SKETCH_LG_K).alias("holders"),
            F.hll_sketch_agg("payee", _DISTINCT_SKETCH_LG_K).alias("payees"),
        )
    )

    def estimate_cardinality(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))

    grouping_sets = [["category", "month_start"], ["category"]]
    return partial_sketches.groupingSets(grouping_sets, "category", "month_start").agg(
        F.sum("txn_count").alias("txn_count"),
        estimate_cardinality("holders").alias("holder_estimate"),
        estimate_cardinality("payees").alias("payee_estimate"),
    )


def frequent_payees(ledger: DataFrame, min_share: float = 0.00175) -> DataFrame:
    """Find payees whose estimated share of all spending rows is at least ``min_share``.

    With the default, every payee above 0.2% is reported and none below 0.15%.
    """
    max_tracked = F.lit(_MAX_TRACKED_PAYEES)
    partial_sketches = (
        get_spending_rows_with_payee(ledger)
        .withColumn("group", _get_merge_group_id())
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("payee"), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so an empty ledger, which has no sketches to merge, produces no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_k = F.lit(min(2 * math.ceil(1 / min_share), _MAX_TRACKED_PAYEES))
    top_payees = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged.select(
        F.inline(top_payees).alias("payee", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def _get_merge_group_id() -> Column:
    return F.spark_partition_id() % _NUM_MERGE_GROUPS
