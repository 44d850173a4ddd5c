"""Ledger queries that read their input tables from ``data_dir``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ledger import build, checks, transfers
from ledgerloom.ledger.stored import read_ledger
from ledgerloom.operators.profile import count_missing_values, profile_columns
from ledgerloom.sources.tables import read_table, read_tables


def stack_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union bank withdrawals, bank deposits and card rows, without adding filler days."""
    bank_rows, card_rows = read_tables(spark, data_dir, "bank_rows", "card_rows")
    return build.union_entries(bank_rows, card_rows.distinct()).drop("account_id")


def ledger_quality(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count the ledger rows that fail each validation rule."""
    ledger = read_ledger(spark, ledger_dir or data_dir)
    return checks.count_rule_violations(ledger, read_table(spark, data_dir, "accounts"))


def summarize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the statement and ledger tables, most missing first."""

    def summarize_table(table_name: str) -> DataFrame:
        missing_counts = count_missing_values(read_table(spark, data_dir, table_name))
        return missing_counts.select(F.lit(table_name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        map(summarize_table, ["bank_rows", "card_rows", "ledger_history"]),
    )


def profile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and summary statistics for every ledger column."""
    return profile_columns(read_ledger(spark, data_dir))


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger's transaction types to help identify invalid labels."""
    return checks.count_rows_by_type(read_ledger(spark, data_dir))


def ledger_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's date range and calendar gap statistics."""
    return checks.check_calendar_completeness(read_ledger(spark, data_dir))


def first_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows for each holder."""
    return checks.get_earliest_rows(read_ledger(spark, data_dir))


def own_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match withdrawals and deposits that transfer money between a holder's own bank accounts."""
    return transfers.own_transfers(read_ledger(spark, data_dir))


def card_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each card payment to the bank withdrawal that funded it, if any."""
    return transfers.card_payment_matches(read_ledger(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match card refunds to their original charges, which still count towards spending totals."""
    return transfers.find_refunded_charges(read_ledger(spark, data_dir))
