"""Transform raw statement rows into ledger entries and build a gap-filled daily ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.entries import (
    DEFAULT_CATEGORY,
    DEPOSITS,
    FILLER_DESCRIPTION,
    FILLER_LABEL,
    WITHDRAW,
)
from ledgerloom.functions.money import null_to_zero, zero
from ledgerloom.operators.calendar import find_missing_days
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.statements.cleaning import (
    bank_transactions,
    filter_valid_dates,
    to_ledger_schema,
    parse_card_amount,
)
from ledgerloom.statements.pulls import latest_card_rows

ENTRY_COLUMNS = (
    "holder_id",
    "txn_date",
    "description",
    "amount",
    "txn_type",
    "category",
)
ENTRY_SCHEMA = (
    "holder_id bigint, txn_date date, description string, amount decimal(18,2), txn_type string,"
    " category string"
)


def union_entries(raw_bank_df: DataFrame, raw_card_df: DataFrame) -> DataFrame:
    """Union raw bank and card rows into ledger entries, dropping rows without a valid date.

    Bank transactions are deduplicated across pulls. Card rows are not, because identical charges
    can be legitimate; the caller must resolve overlapping card pulls.
    """
    return union_typed_entries(
        bank_transactions(raw_bank_df),
        parse_card_amount(filter_valid_dates(raw_card_df)),
    )


def build_deduplicated_entries(
    raw_bank_df: DataFrame, raw_card_df: DataFrame
) -> DataFrame:
    """Build deduplicated entries from overlapping pulls and apply `fill_defaults`.

    Only the latest pull is used for each card and day.
    """
    return fill_defaults(
        union_typed_entries(
            bank_transactions(raw_bank_df), latest_card_rows(raw_card_df)
        )
    )


def union_typed_entries(
    bank_df: DataFrame,
    card_df: DataFrame,
    default_category: str = DEFAULT_CATEGORY,
    carried: Sequence[str] = ("account_id",),
) -> DataFrame:
    """Return one entry per card row and one per non-null, nonzero withdrawal or deposit.

    The ``carried`` columns are passed through after `ENTRY_COLUMNS`.
    """
    amount_cols = [
        F.col("withdrawals").alias(WITHDRAW),
        F.col("deposits").alias(DEPOSITS),
    ]
    id_cols = ["holder_id", "txn_date", "description", *carried]
    unpivoted_df = bank_df.unpivot(id_cols, amount_cols, "txn_type", "amount")
    return (
        to_ledger_schema(card_df)
        .select(*ENTRY_COLUMNS, *carried)
        .unionByName(
            unpivoted_df.filter(F.col("amount") != 0), allowMissingColumns=True
        )
        .fillna({"category": default_category})
    )


def fill_defaults(entries_df: DataFrame) -> DataFrame:
    """Fill null amounts and descriptions with the values used for filler rows."""
    filled_df = entries_df.withColumn("amount", null_to_zero("amount"))
    return filled_df.fillna({"description": FILLER_DESCRIPTION})


def build_filler_entries(gaps_df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Build a filler entry per ``holder_id`` and ``gap_date``, keeping the ``carried`` columns."""
    return gaps_df.select(
        "holder_id",
        F.col("gap_date").alias("txn_date"),
        F.lit(FILLER_DESCRIPTION).alias("description"),
        zero().alias("amount"),
        F.lit(FILLER_LABEL).alias("txn_type"),
        F.lit(FILLER_LABEL).alias("category"),
        F.lit(None).cast("bigint").alias("account_id"),
        *carried,
    )


def daily_ledger(entries_df: DataFrame) -> DataFrame:
    """Return the entries plus a filler row for each missing day.

    Only distinct days are shuffled, and checkpointing avoids repeating the shuffle on each read.
    """
    gaps_df = checkpoint(find_missing_days(entries_df, ["holder_id"], "txn_date"))
    return fill_defaults(entries_df).unionByName(build_filler_entries(gaps_df))
