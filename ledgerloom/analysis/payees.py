"""Payee analyses: top payees, duplicate charges and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import get_spending_rows_with_payee, spending_rows
from ledgerloom.functions.money import TOTAL_TYPE, total
from ledgerloom.operators.balancing import salted_join, spread
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.ranking import argmax_name, top_n_per_group
from ledgerloom.operators.spelling import find_single_edit_links
from ledgerloom.sources.scratch import checkpoint

# Shorter names that differ by one character are more likely to be distinct payees than typos.
MIN_FUZZY_MATCH_LENGTH = 8


def top_payees(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each holder's top payees by total spend."""
    totals = (
        get_spending_rows_with_payee(ledger)
        .groupBy("holder_id", "payee")
        .agg(
            total("spend").alias("spend"),
            F.count("*").alias("txn_count"),
            F.max("txn_date").alias("last_date"),
        )
    )
    return top_n_per_group(
        totals, ["holder_id"], [F.desc("spend"), "payee"], top_n
    ).select("holder_id", "place", "payee", "spend", "txn_count", "last_date")


def find_duplicate_charges(ledger: DataFrame) -> DataFrame:
    """Find duplicate charges on the same account and date, with the excess amount charged."""
    charge_keys = [
        "holder_id",
        "account_id",
        "txn_date",
        "txn_type",
        "description",
        "spend",
    ]
    charge_counts = (
        spending_rows(ledger)
        .groupBy(*charge_keys)
        .agg(F.min("entry_id").alias("first_entry_id"), F.count("*").alias("copies"))
    )
    excess = (F.col("spend") * (F.col("copies") - 1)).cast(TOTAL_TYPE)
    return charge_counts.filter(F.col("copies") > 1).select(
        "first_entry_id", *charge_keys, "copies", excess.alias("excess")
    )


def cluster_payee_spellings(ledger: DataFrame) -> DataFrame:
    """Map each payee to the most common spelling among names connected by single-edit links."""
    payee_counts = (
        get_spending_rows_with_payee(ledger)
        .groupBy("payee")
        .agg(F.count("*").alias("txn_count"))
    )
    # Use numeric node IDs instead of names in the graph. Checkpoint to keep the IDs stable.
    payees = checkpoint(
        payee_counts.withColumn("node", F.monotonically_increasing_id())
    )
    candidates = spread(payees).filter(F.length("payee") >= MIN_FUZZY_MATCH_LENGTH)
    components = connected_components(
        find_single_edit_links(candidates, "payee", "node")
    )
    cluster_members = checkpoint(
        payees.join(components, "node", "left").select(
            "payee", "txn_count", F.coalesce("root", "node").alias("root")
        )
    )
    clusters = cluster_members.groupBy("root").agg(
        argmax_name("payee", "txn_count").alias("canonical_payee"),
        F.count("*").alias("group_size"),
    )
    return salted_join(cluster_members, clusters, ["root"]).drop("root")
