"""Parse raw statement rows into typed columns and flag invalid values. Bad rows never fail a job."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import is_unreadable_date, parse_statement_date
from ledgerloom.functions.entries import CREDIT
from ledgerloom.functions.money import is_unreadable_money, parse_money, zero
from ledgerloom.functions.text import empty_to_null, is_non_empty
from ledgerloom.statements.institutions import BANK_B, BANK_MONEY

log = logging.getLogger(__name__)

ROW_KEY = ("pull_id", "row_no")

# Deduplication key for bank transactions. The balance distinguishes otherwise identical purchases.
BANK_TRANSACTION_KEY = ("holder_id", "txn_date", "description", *BANK_MONEY)


def deduplicate_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and the given columns, dropping duplicates from repeated deliveries."""
    return df.select(*ROW_KEY, *columns).distinct()


def union_statements(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Union bank and card rows, adding a ``statement`` column set to ``bank`` or ``card``."""
    bank_df = bank_rows.select(F.lit("bank").alias("statement"), "*")
    card_df = card_rows.select(F.lit("card").alias("statement"), "*")
    return bank_df.unionByName(card_df, allowMissingColumns=True)


def txn_date() -> Column:
    """Parse a raw row's ``date_text``, returning null if it is invalid."""
    return parse_statement_date(F.col("date_text"))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Add ``txn_date`` to raw rows and drop those whose date cannot be parsed."""
    # Without the explode, Spark would inline the expression into the filter and parse dates twice.
    parsed_date = F.explode(F.array(txn_date()))
    return df.withColumn("txn_date", parsed_date).filter(F.col("txn_date").isNotNull())


def parse_bank_values(df: DataFrame) -> DataFrame:
    """Parse the money columns of raw bank rows and convert empty descriptions to null.

    ``bank_b`` reports withdrawals as negative and leaves zero cells empty, so its withdrawals are
    converted to absolute values and its nulls to 0. Missing money columns are logged and treated
    as empty.
    """
    missing_cols = [name for name in BANK_MONEY if name not in df.columns]
    if missing_cols:
        log.warning(
            "bank rows lack the money columns %s; reading them as empty",
            ", ".join(missing_cols),
        )

    is_bank_b = F.col("institution") == BANK_B
    amounts = {
        name: parse_money(
            (F.lit(None) if name in missing_cols else F.col(name)).cast("string")
        )
        for name in BANK_MONEY
    }
    filled_amounts = {
        name: F.coalesce(amount, F.when(is_bank_b, zero()))
        for name, amount in amounts.items()
    }
    withdrawals = F.when(is_bank_b, F.abs("withdrawals")).otherwise(
        F.col("withdrawals")
    )
    return df.withColumns(filled_amounts).withColumns(
        {"description": empty_to_null("description"), "withdrawals": withdrawals}
    )


def parse_card_amount(df: DataFrame) -> DataFrame:
    """Parse the amount column of raw card rows. Payments and refunds stay negative."""
    return df.withColumn("amount", parse_money("amount"))


def to_ledger_schema(card_rows: DataFrame) -> DataFrame:
    """Add the ledger's ``description``, ``txn_type`` and ``category`` columns to card rows."""
    return card_rows.withColumns(
        {
            "description": empty_to_null("merchant"),
            "txn_type": F.lit(CREDIT),
            "category": empty_to_null("category"),
        }
    )


def clean_bank_rows(bank_rows: DataFrame) -> DataFrame:
    """Deduplicate and parse bank rows. Invalid values become null."""
    parsed_df = parse_bank_values(bank_rows.drop("pulled_at").distinct())
    return parsed_df.withColumn("txn_date", txn_date()).select(
        *ROW_KEY,
        "holder_id",
        "account_id",
        "institution",
        "txn_date",
        "description",
        *BANK_MONEY
    )


def clean_card_rows(card_rows: DataFrame) -> DataFrame:
    """Deduplicate card rows and parse them into the ledger schema. Invalid values become null."""
    parsed_df = to_ledger_schema(
        parse_card_amount(card_rows.drop("pulled_at", "institution").distinct())
    )
    value_cols = ["txn_date", "description", "amount", "txn_type", "category"]
    return parsed_df.withColumn("txn_date", txn_date()).select(
        *ROW_KEY, "holder_id", "account_id", *value_cols
    )


def bank_transactions(bank_rows: DataFrame) -> DataFrame:
    """Return bank transactions with a valid date, deduplicated across a holder's pulls and accounts.

    Each transaction takes the lowest ``account_id`` among its duplicates.
    """
    grouped = parse_bank_values(filter_valid_dates(bank_rows)).groupBy(
        *BANK_TRANSACTION_KEY
    )
    return grouped.agg(F.min("account_id").alias("account_id"))


def bank_transaction_occurrences(bank_rows: DataFrame) -> DataFrame:
    """Return the source row count and first and last pull time for each of `bank_transactions`."""
    parsed_df = parse_bank_values(
        filter_valid_dates(bank_rows.drop("account_id").distinct())
    )
    return parsed_df.groupBy(*BANK_TRANSACTION_KEY).agg(
        F.count("*").alias("copies"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )


def bad_value_checks() -> dict[str, Column]:
    """Map each date and money column of `union_statements` to a predicate for invalid values.

    Checks are in order of precedence. Bank money columns may be empty; the date and a card row's
    amount are required.
    """
    is_card = F.col("statement") == "card"
    bank_checks = {
        c: is_non_empty(F.col(c)) & is_unreadable_money(F.col(c)) for c in BANK_MONEY
    }
    return {
        "date_text": is_unreadable_date(F.col("date_text")),
        **bank_checks,
        "amount": is_card & is_unreadable_money(F.col("amount")),
    }


def with_first_error(statements_df: DataFrame) -> DataFrame:
    """Add the first error's ``reason``, ``column_name`` and ``bad_text``; null for valid rows."""
    return statements_df.select("*", F.inline_outer(_first_error()))


def unreadable_rows(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Return distinct rows with an invalid date or amount, with all columns and the first error."""
    return (
        union_statements(bank_rows, card_rows)
        .select("*", F.inline(_first_error()))
        .distinct()
    )


def _first_error() -> Column:
    """Return a single-element array with the row's first error, or null for a valid row."""

    def build_error(name: str) -> Column:
        return F.struct(
            F.lit("date" if name == "date_text" else "amount").alias("reason"),
            F.lit(name).alias("column_name"),
            F.col(name).alias("bad_text"),
        )

    checks = bad_value_checks().items()
    return F.coalesce(
        *[F.when(is_invalid, F.array(build_error(name))) for name, is_invalid in checks]
    )
