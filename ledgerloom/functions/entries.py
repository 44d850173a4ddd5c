"""Business rules for ledger entries: types, signs, spending, payees and categories.

The expressions read the ledger columns ``txn_type``, ``amount``, ``description`` and ``category``.
All jobs share these rules, which keeps batch and streaming results consistent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.money import TOTAL_TYPE, total, zero

WITHDRAW = "withdraw"
DEPOSITS = "deposits"
CREDIT = "credit"
TRANSACTION_TYPES = (WITHDRAW, DEPOSITS, CREDIT)

# Placeholder values for days without transactions and rows without a category.
FILLER_DESCRIPTION = "No Transaction"
FILLER_LABEL = "None"
DEFAULT_CATEGORY = "Debit_Card"


def has_type(*txn_types: str) -> Column:
    """Return true for rows of any of the given types and false (never null) otherwise."""
    return F.col("txn_type").isNotNull() & F.col("txn_type").isin(*txn_types)


def is_transaction() -> Column:
    """Return true for bank withdrawals, bank deposits and card rows."""
    return has_type(*TRANSACTION_TYPES)


def is_filler() -> Column:
    """Return true for the placeholder rows of days without transactions."""
    is_untyped = F.col("txn_type").isNull() | (F.col("txn_type") == FILLER_LABEL)
    return is_untyped & (F.col("amount") == 0)


def is_spending() -> Column:
    """Return true for withdrawals and card charges, excluding card payments and refunds."""
    amount = F.col("amount")
    return (has_type(WITHDRAW) & (amount != 0)) | (has_type(CREDIT) & (amount > 0))


def spend() -> Column:
    """Return the absolute amount for spending rows and null otherwise."""
    return F.when(is_spending(), F.abs("amount"))


def income() -> Column:
    """Return the absolute amount for deposits and null otherwise."""
    return F.when(F.col("txn_type") == DEPOSITS, F.abs("amount"))


def signed_amount() -> Column:
    """Return income as positive, spending as negative and everything else as 0.

    Card payments are 0 because the original charges already count as spending.
    """
    return F.coalesce(income(), -spend(), zero())


def cash_flow_totals() -> list[Column]:
    """Return the ``total_income``, ``total_spending`` (<= 0) and ``net_cash_flow`` aggregates."""
    total_income = total(income())
    total_spend = total(spend())
    return [
        total_income.alias("total_income"),
        (-total_spend).alias("total_spending"),
        (total_income - total_spend).cast(TOTAL_TYPE).alias("net_cash_flow"),
    ]


def card_totals(amount: Column) -> list[Column]:
    """Return the card ``charges`` and ``repayments`` aggregates, both as positive sums."""
    return [
        total(F.when(amount > 0, amount)).alias("charges"),
        total(F.when(amount < 0, -amount)).alias("repayments"),
    ]


def year_and_month() -> list[Column]:
    """Extract the ``year`` and ``month`` numbers from ``txn_date``."""
    return [F.year("txn_date").alias("year"), F.month("txn_date").alias("month")]


def payee() -> Column:
    """Extract the payee as the lowercased description before any ``#``; empty if unknown."""
    description_prefix = F.substring_index(F.coalesce("description", F.lit("")), "#", 1)
    return F.trim(F.lower(description_prefix))


def has_payee() -> Column:
    """Check whether `payee` is non-empty without computing it."""
    return F.col("description").rlike(r"\A *+[^#]")


def category() -> Column:
    """Return the reporting category, falling back to `DEFAULT_CATEGORY`."""
    return F.coalesce("category", F.lit(DEFAULT_CATEGORY))


def issuer_category() -> Column:
    """Return the category assigned by the card issuer, or null for placeholder values."""
    raw_category = F.col("category")
    return F.when(~raw_category.isin("", FILLER_LABEL, DEFAULT_CATEGORY), raw_category)
