"""Profile, parse and normalize the raw date and amount strings in statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import DATE_FORMATS, UNPARSEABLE_FORMAT, parse_any_date
from ledgerloom.functions.entries import year_and_month
from ledgerloom.functions.money import null_to_zero, parse_money
from ledgerloom.statements.cleaning import (
    ROW_KEY,
    union_statements,
    txn_date,
    deduplicate_rows,
)
from ledgerloom.statements.institutions import BANK_MONEY


def profile_date_strings(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Count and strictly parse distinct date strings. Aggregating first parses each only once."""
    counts = (
        union_statements(bank_rows, card_rows)
        .groupBy("date_text")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("txn_date", txn_date()).select(
        "date_text",
        "txn_date",
        F.col("txn_date").cast("string").alias("iso_text"),
        *year_and_month(),
        "row_count",
    )


def profile_money_strings(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Count and parse distinct money strings.

    For unparseable strings, ``amount`` is null and ``amount_or_zero`` is 0.00.
    """
    bank_cells = bank_rows.select(F.explode(F.array(*BANK_MONEY)).alias("money_text"))
    cells = bank_cells.unionByName(
        card_rows.select(F.col("amount").alias("money_text"))
    )
    counts = cells.groupBy("money_text").agg(F.count("*").alias("cell_count"))
    return counts.withColumn("amount", parse_money("money_text")).select(
        "money_text",
        "amount",
        null_to_zero("amount").alias("amount_or_zero"),
        "cell_count",
    )


def normalize_dates(rows: DataFrame) -> DataFrame:
    """Rewrite ``date_text`` in the format ``Jul 2, 2023``, leaving unparseable values unchanged."""
    normalized = F.date_format(
        parse_any_date(F.col("date_text"))["date"], DATE_FORMATS["short"][1]
    )
    return rows.withColumn("date_text", F.coalesce(normalized, "date_text"))


def parse_dates_leniently(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Parse each row's date in any supported format and report which format matched."""
    rows = deduplicate_rows(
        union_statements(bank_rows, card_rows), "statement", "date_text"
    )
    parsed_date = F.col("reading.date")
    format_name = F.when(parsed_date.isNotNull(), F.col("reading.form")).otherwise(
        UNPARSEABLE_FORMAT
    )
    return rows.withColumn("reading", parse_any_date(F.col("date_text"))).select(
        "statement",
        *ROW_KEY,
        parsed_date.alias("txn_date"),
        format_name.alias("date_form"),
    )
