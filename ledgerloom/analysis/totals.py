"""Spending filters and aggregations shared by most analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import entries
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import total


def spending_rows(ledger_df: DataFrame) -> DataFrame:
    """Return withdrawals and card charges with the common grouping columns.

    Adds ``spend``, ``month_start``, ``payee`` (empty when unknown) and ``issuer_category`` (null
    for placeholders), and fills in a missing ``category``. Spark prunes any unused columns.
    """
    return ledger_df.filter(entries.is_spending()).withColumns(
        {
            "spend": F.abs("amount"),
            "month_start": month_start("txn_date"),
            "payee": entries.payee(),
            "issuer_category": entries.issuer_category(),
            "category": entries.category(),
        }
    )


def get_spending_rows_with_payee(ledger_df: DataFrame) -> DataFrame:
    """Return the rows from `spending_rows` that have a payee."""
    return spending_rows(ledger_df.filter(entries.has_payee()))


def compute_daily_totals(ledger_df: DataFrame) -> DataFrame:
    """Sum ``spend`` and ``income`` for each holder and ``txn_date`` with rows of any type."""
    return _aggregate_spend_and_income(ledger_df, "txn_date")


def compute_monthly_totals(ledger_df: DataFrame) -> DataFrame:
    """Sum ``spend`` and ``income`` for each holder and ``month_start`` with rows of any type."""
    with_month_df = ledger_df.withColumn("month_start", month_start("txn_date"))
    return _aggregate_spend_and_income(with_month_df, "month_start")


def compute_monthly_category_spend(ledger_df: DataFrame) -> DataFrame:
    """Sum ``spend`` for each holder, category and month with any spending."""
    grouped = spending_rows(ledger_df).groupBy("holder_id", "category", "month_start")
    return grouped.agg(total("spend").alias("spend"))


def _aggregate_spend_and_income(ledger_df: DataFrame, period_col: str) -> DataFrame:
    return ledger_df.groupBy("holder_id", period_col).agg(
        total(entries.spend()).alias("spend"), total(entries.income()).alias("income")
    )
