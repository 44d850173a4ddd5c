"""Data quality checks to run on a stored ledger before analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import entries
from ledgerloom.functions.money import safe_divide
from ledgerloom.functions.text import is_non_empty
from ledgerloom.ledger.build import ENTRY_COLUMNS
from ledgerloom.operators.ranking import top_n_per_group


def count_rule_violations(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the count and percentage of ledger rows that fail each of six validation rules.

    The ledger is scanned once and aggregated to one row per account before joining ``accounts``.
    """
    account_keys = ["account_id", "holder_id"]
    is_transaction = entries.is_transaction()
    is_bank = entries.has_type(entries.WITHDRAW, entries.DEPOSITS)
    conditions = {
        "unknown_type": ~is_transaction & ~entries.is_filler(),
        "missing_description": is_transaction & ~is_non_empty(F.trim("description")),
        "missing_category": is_transaction & ~is_non_empty(F.col("category")),
        "negative_bank_amount": is_bank & (F.col("amount") < 0),
    }
    row_count = F.col("count")
    per_account = (
        ledger.groupBy("account_id", *ENTRY_COLUMNS)
        .count()
        .groupBy(*account_keys)
        .agg(
            *[
                F.sum(F.when(failed, row_count)).alias(rule)
                for rule, failed in conditions.items()
            ],
            F.sum(row_count - 1).alias("repeated_row"),
            F.sum(F.when(is_transaction, row_count)).alias("real_rows"),
            F.sum(row_count).alias("all_rows"),
        )
        .join(
            accounts.select(*account_keys, F.lit(True).alias("registered")),
            account_keys,
            "left",
        )
        .withColumn(
            "unknown_account", F.when(F.col("registered").isNull(), F.col("real_rows"))
        )
    )
    rules = [*conditions, "unknown_account", "repeated_row"]
    return (
        per_account.agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in [*rules, "all_rows"]]
        )
        .unpivot("all_rows", rules, "check_name", "failed_rows")
        .withColumn("pct", safe_divide(F.col("failed_rows") * 100, F.col("all_rows")))
        .drop("all_rows")
    )


def count_rows_by_type(ledger: DataFrame) -> DataFrame:
    """Count rows per ``txn_type`` and flag whether each type is recognised."""
    counts = ledger.groupBy("txn_type").agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "known", entries.has_type(*entries.TRANSACTION_TYPES, entries.FILLER_LABEL)
    )


def check_calendar_completeness(ledger: DataFrame) -> DataFrame:
    """Return each holder's date range, number of days without rows and longest gap."""
    previous_date = F.lag("txn_date").over(
        Window.partitionBy("holder_id").orderBy("txn_date")
    )
    gap = F.zeroifnull(F.datediff("txn_date", previous_date) - 1).cast("bigint")
    days = ledger.select("holder_id", "txn_date").distinct().withColumn("gap", gap)
    return days.groupBy("holder_id").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        (F.count("*") + F.sum("gap")).alias("calendar_days"),
        F.sum("gap").alias("missing_days"),
        F.max("gap").alias("longest_gap"),
    )


def get_earliest_rows(ledger: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the earliest ``num_rows`` rows for each holder."""
    return top_n_per_group(
        ledger, ["holder_id"], ["txn_date", "entry_id"], num_rows
    ).select("holder_id", "place", "entry_id", *ENTRY_COLUMNS[1:])
