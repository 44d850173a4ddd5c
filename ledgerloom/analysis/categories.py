"""Spending by category and peer comparisons between holders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import compute_monthly_category_spend, spending_rows
from ledgerloom.concurrency import run_together
from ledgerloom.functions.entries import DEFAULT_CATEGORY, WITHDRAW, category, has_type
from ledgerloom.functions.money import TOTAL_TYPE, safe_divide, total
from ledgerloom.ledger.transfers import find_internal_entries, find_refunded_charges
from ledgerloom.operators.balancing import salted_join
from ledgerloom.operators.ordered import amount_distribution, distribution_median
from ledgerloom.operators.ranking import argmax_name, with_rank
from ledgerloom.sources.scratch import checkpoint


def spending_by_category(ledger: DataFrame) -> DataFrame:
    """Compute each holder's all-time spending per category, with its share and rank."""
    totals = (
        spending_rows(ledger)
        .groupBy("holder_id", "category")
        .agg(F.count("*").alias("txn_count"), total("spend").alias("spend"))
    )
    return _add_share_and_rank(totals, ["holder_id"])


def net_spending_by_category(ledger: DataFrame) -> DataFrame:
    """Compute spending per holder and category, net of internal transfers (``moved``) and refunds.

    Matched transfers and refunds retain their category, so they can be aggregated and subtracted
    without a join back to the ledger.
    """
    ledger, keys = ledger.withColumn("category", category()), ["holder_id", "category"]
    transfers, refunded = run_together(
        ledger.sparkSession,
        lambda: find_internal_entries(ledger, ["category"]).filter(has_type(WITHDRAW)),
        lambda: find_refunded_charges(ledger, carried=["category"]),
    )
    sources = {"spend": spending_rows(ledger), "moved": transfers, "refunded": refunded}
    amount_dfs = [
        df.select(*keys, F.abs("amount").alias(name)) for name, df in sources.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), amount_dfs
    )
    totals = unioned.groupBy(*keys).agg(*[total(name).alias(name) for name in sources])
    net_spend = F.col("spend") - F.col("moved") - F.col("refunded")
    return totals.withColumn("net_spend", net_spend.cast(TOTAL_TYPE))


def get_top_categories(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top categories per holder and month, with their share of total monthly spend."""
    month_keys = ["holder_id", "month_start"]
    ranked = _add_share_and_rank(compute_monthly_category_spend(ledger), month_keys)
    top_categories = ranked.filter(F.col("place") <= top_n)
    return top_categories.select(*month_keys, "place", "category", "spend", "share")


def peer_spending_rank(ledger: DataFrame) -> DataFrame:
    """Rank each holder's spending among all holders with spending in the same category and month.

    A single group can contain every holder, so ranks and medians are derived from the distribution
    of distinct totals to avoid sorting the group in one task.
    """
    peer_keys = ["category", "month_start"]
    monthly_spend = checkpoint(compute_monthly_category_spend(ledger))
    distribution = checkpoint(amount_distribution(monthly_spend, peer_keys, "spend"))
    medians = distribution.groupBy(*peer_keys).agg(
        distribution_median("spend").alias("peer_median")
    )
    peer_stats = salted_join(distribution, medians, peer_keys).select(
        *peer_keys,
        "spend",
        F.col("rows_total").alias("peer_count"),
        "peer_median",
        safe_divide(F.col("rows_before"), F.col("rows_total")).alias("share_below"),
    )
    ranked = salted_join(monthly_spend, peer_stats, [*peer_keys, "spend"])
    return ranked.select("holder_id", *peer_stats.columns)


def count_category_votes(spending: DataFrame) -> DataFrame:
    """Count rows per ``payee`` and issuer-assigned ``category`` (including null) as ``votes``."""
    by_payee = spending.groupBy("payee", F.col("issuer_category").alias("category"))
    return by_payee.agg(F.count("*").alias("votes"))


def get_most_common_category(votes: DataFrame) -> DataFrame:
    """Return each known payee's most common category from the `count_category_votes` output.

    Ties are broken by category name in ascending order.
    """
    valid_votes = votes.filter(F.col("category").isNotNull() & (F.col("payee") != ""))
    return valid_votes.groupBy("payee").agg(
        argmax_name("category", "votes").alias("category"),
        F.max("votes").alias("votes"),
    )


def fill_category_by_payee(ledger: DataFrame) -> DataFrame:
    """Impute categories for uncategorized spending from the payee's most common issuer category."""
    spending = spending_rows(ledger)
    votes = checkpoint(count_category_votes(spending))
    imputed = salted_join(
        spending.filter(F.col("issuer_category").isNull()).select(
            "entry_id", "holder_id", "payee"
        ),
        get_most_common_category(votes),
        ["payee"],
        "left",
        counts=votes.filter(F.col("category").isNull()).withColumnRenamed(
            "votes", "count"
        ),
    )
    return imputed.drop("payee").fillna({"category": DEFAULT_CATEGORY, "votes": 0})


def _add_share_and_rank(totals: DataFrame, keys: list[str]) -> DataFrame:
    share = safe_divide(F.col("spend"), F.sum("spend").over(Window.partitionBy(*keys)))
    return with_rank(
        totals.withColumn("share", share), keys, [F.desc("spend"), "category"]
    )
