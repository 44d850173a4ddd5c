"""Transaction size statistics and outlier detection per holder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import spending_rows
from ledgerloom.functions import entries
from ledgerloom.functions.money import safe_divide
from ledgerloom.functions.outliers import (
    DEFAULT_NUM_STDDEVS,
    exceeds_threshold,
    threshold,
)
from ledgerloom.operators.balancing import salted_join
from ledgerloom.operators.clipping import clip_outliers
from ledgerloom.operators.ordered import (
    amount_distribution,
    distribution_median,
    distribution_stddev,
)
from ledgerloom.sources.scratch import checkpoint

MAX_CLIPPING_PASSES = 10

_GROUP_KEYS = ["holder_id", "txn_type"]


def summarize_amounts_by_type(ledger_df: DataFrame) -> DataFrame:
    """Return count, mean, exact median, stddev and max of absolute amounts per holder and type."""
    sizes_df = ledger_df.filter(entries.is_transaction()).withColumn(
        "size", F.abs("amount")
    )
    return (
        amount_distribution(sizes_df, _GROUP_KEYS, "size")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("rows").alias("txn_count"),
            safe_divide(F.max("sum_total"), F.sum("rows")).alias("mean_size"),
            distribution_median("size").alias("median_size"),
            distribution_stddev("size").alias("stddev_size"),
            F.max("size").alias("max_size"),
        )
    )


def find_large_transactions(
    ledger_df: DataFrame, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> DataFrame:
    """Return spending and deposits whose z-score per holder and type exceeds ``num_stddevs``."""
    abs_amount = F.abs("amount").cast("double")
    transactions_df = ledger_df.filter(
        entries.is_transaction() & (entries.signed_amount() != 0)
    ).select("entry_id", "holder_id", "txn_date", "txn_type", "amount")
    upper_bound = threshold(F.col("mean_size"), F.col("stddev"), num_stddevs)
    stats_df = checkpoint(
        transactions_df.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("count"),
            F.avg(abs_amount).alias("mean_size"),
            F.stddev_samp(abs_amount).alias("stddev"),
        )
    )
    z_score = safe_divide(abs_amount - F.col("mean_size"), F.col("stddev"))
    nonzero_stddev_df = stats_df.filter(F.col("stddev") > 0)
    outliers_df = salted_join(
        transactions_df, nonzero_stddev_df, _GROUP_KEYS, counts=stats_df
    ).filter(exceeds_threshold(abs_amount, upper_bound))
    return outliers_df.select(
        *transactions_df.columns, "mean_size", z_score.alias("z_score")
    )


def compute_sigma_clipped_baseline(
    ledger_df: DataFrame, max_passes: int = MAX_CLIPPING_PASSES
) -> DataFrame:
    """Compute baseline spend per holder and type using iterative sigma clipping.

    One extreme value can inflate the standard deviation enough to mask smaller outliers. Removing
    it lets the next pass detect them.
    """
    return clip_outliers(
        spending_rows(ledger_df), _GROUP_KEYS, "spend", max_passes
    ).select(
        *_GROUP_KEYS,
        F.col("passes").alias("rounds"),
        F.col("kept").alias("kept_count"),
        F.col("removed").alias("removed_count"),
        F.col("mean").alias("baseline_mean"),
        F.col("largest").alias("largest_kept"),
    )
