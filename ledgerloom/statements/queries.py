"""Statement query entry points. Each reads its input tables from ``data_dir``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import read_with_inferred_schema, read_table, read_tables
from ledgerloom.statements import (
    backfill,
    balances,
    cleaning,
    files,
    pages,
    pulls,
    repair,
    spellings,
)
from ledgerloom.statements.institutions import PULL_WINDOWS, REACH_DAYS


def discover_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts on overview pages and flag those missing from the accounts table."""
    return pages.listed_accounts(
        *read_tables(spark, data_dir, "overview_pages", "accounts")
    )


def page_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved page's table was found and how many rows were extracted."""
    return pages.audit_pages(read_table(spark, data_dir, "statement_pages"))


def file_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each statement file differs from its institution's expected schema."""
    return files.audit_files(read_table(spark, data_dir, "statement_files"))


def parse_statement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its strictly parsed date and occurrence count."""
    return spellings.profile_date_strings(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def parse_money_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct money string with its exact parsed amount and occurrence count."""
    return spellings.profile_money_strings(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def normalize_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date in any of five formats, recovering rows that strict parsing drops."""
    return spellings.parse_dates_leniently(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def clean_bank_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bank rows with both banks' sign conventions normalized."""
    return cleaning.clean_bank_rows(
        read_with_inferred_schema(spark, data_dir, "bank_rows")
    )


def clean_card_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed card rows in the ledger schema."""
    return cleaning.clean_card_rows(read_table(spark, data_dir, "card_rows"))


def dedupe_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bank transactions across overlapping pulls."""
    return cleaning.bank_transaction_occurrences(
        read_table(spark, data_dir, "bank_rows")
    )


def gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which an account has no statement rows."""
    return pulls.days_without_rows(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def statement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each pull's file name from its account and the dates of its first and last row."""
    return pulls.label_pulls(
        *read_tables(spark, data_dir, "bank_rows", "card_rows", "accounts")
    )


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods covered by each account's pulls; gaps may need a backfill."""
    return pulls.covered_periods(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def backfill_plan(
    spark: SparkSession,
    data_dir: str,
    windows: Mapping[str, Sequence[str]] = PULL_WINDOWS,
) -> DataFrame:
    """Return the pull needed to backfill each coverage gap, and the unrecoverable days."""
    tables = read_tables(spark, data_dir, "bank_rows", "card_rows", "accounts")
    return backfill.backfill_plan(*tables, windows)


def accounts_due_for_pull(
    spark: SparkSession, data_dir: str, reach_days: Mapping[str, int] = REACH_DAYS
) -> DataFrame:
    """Report which accounts need a pull soon, before transactions leave the lookback window."""
    tables = [
        "accounts",
        "statement_pages",
        "statement_files",
        "bank_rows",
        "card_rows",
    ]
    return pulls.pull_deadlines(
        *read_tables(spark, data_dir, *tables), reach_days=reach_days
    )


def merge_card_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping pulls into one history per card, using the latest pull for each date."""
    return pulls.latest_card_rows(read_table(spark, data_dir, "card_rows"))


def card_pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card charges added, removed or changed between consecutive pulls."""
    return pulls.diff_card_pulls(read_table(spark, data_dir, "card_rows"))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank rows whose balance does not reconcile, which suggests misparsed amounts."""
    return balances.find_unreconciled_rows(read_table(spark, data_dir, "bank_rows"))


def repair_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dates, amounts and balances in bank rows from neighbouring rows."""
    return repair.repair_bank_rows(read_table(spark, data_dir, "bank_rows"))


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank account's daily closing balance."""
    return balances.daily_balances(read_table(spark, data_dir, "bank_rows"))


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank account's overdraft periods with their duration and overdrawn amount."""
    return balances.find_overdraft_periods(read_table(spark, data_dir, "bank_rows"))


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's total month-end balance across all bank accounts."""
    return balances.month_end_balances(read_table(spark, data_dir, "bank_rows"))
