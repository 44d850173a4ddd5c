"""Statement pull labels, date coverage, deadlines and resolution of overlapping pulls."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.text import format_date_range
from ledgerloom.operators.balancing import salted_join
from ledgerloom.operators.calendar import find_missing_days, assign_run_ids
from ledgerloom.operators.ordered import with_previous_row
from ledgerloom.sources.scratch import checkpoint, stage
from ledgerloom.statements.cleaning import (
    ROW_KEY,
    filter_valid_dates,
    union_statements,
    txn_date,
    deduplicate_rows,
    parse_card_amount,
)
from ledgerloom.statements.institutions import REACH_DAYS

_SECONDS_PER_HOUR = 3600


def last_pull_day(bank_rows: DataFrame, card_rows: DataFrame) -> Column:
    """Return the UTC date of the latest pull as a literal column, or null if there are no pulls."""
    latest = union_statements(bank_rows, card_rows).agg(utc_day(F.max("pulled_at")))
    return F.lit(latest.first()[0]).cast("date")


def summarize_pulls(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pull's distinct ``row_count`` and the dates of its first and last row.

    Distinct row numbers are counted with 64-bit bitmaps to avoid shuffling individual rows.
    """
    block_stats = (
        rows.withColumn("txn_date", txn_date())
        .groupBy(*keys, F.shiftright("row_no", 6))
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(row_no & 63))"))).alias(
                "row_count"
            ),
            F.min("row_no").alias("row_no"),
            F.min_by("txn_date", "row_no").alias("first_date"),
            F.max_by("txn_date", "row_no").alias("last_date"),
        )
    )
    return block_stats.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.min_by("first_date", "row_no").alias("first_date"),
        F.max_by("last_date", "row_no").alias("last_date"),
    )


def label_pulls(
    bank_rows: DataFrame, card_rows: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build a file name for each pull, with its dates in statement order (newest first)."""
    pulls = summarize_pulls(
        union_statements(bank_rows, card_rows), ["statement", "pull_id", "account_id"]
    )
    account_name = F.translate("account_name", " ", "_")
    label = F.concat(
        account_name,
        F.lit("_"),
        format_date_range("first_date", "last_date"),
        F.lit(".csv"),
    )
    joined = salted_join(checkpoint(pulls), accounts, ["account_id"], "left")
    return joined.select(*pulls.columns, label.alias("label"))


def days_without_rows(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Return the dates with no rows between each account's first and last transaction date."""
    # Each date has few string representations, so deduplicating first leaves far fewer to parse.
    date_strings = (
        union_statements(bank_rows, card_rows)
        .select("account_id", "date_text")
        .distinct()
    )
    return find_missing_days(
        filter_valid_dates(date_strings), ["account_id"], "txn_date"
    )


def covered_periods(bank_rows: DataFrame, card_rows: DataFrame) -> DataFrame:
    """Return the contiguous periods covered by each account's pulls, and the gap before each.

    A pull covers every day from its oldest row through the pull date.
    """
    pulls = (
        filter_valid_dates(union_statements(bank_rows, card_rows))
        .groupBy("account_id", "statement", "pull_id")
        .agg(
            F.min("txn_date").alias("from_date"),
            F.greatest(F.max("txn_date"), utc_day(F.max("pulled_at"))).alias("to_date"),
        )
    )
    intervals = pulls.groupBy("account_id", "from_date").agg(
        F.max("to_date").alias("to_date"), F.count("*").alias("pull_count")
    )
    return (
        assign_run_ids(intervals, ["account_id"], "from_date", "to_date")
        .groupBy("account_id", "run")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.sum("pull_count").alias("pull_count"),
            F.max("free_days").cast("bigint").alias("gap_before"),
        )
        .drop("run")
    )


def pull_deadlines(
    accounts: DataFrame,
    *pull_tables: DataFrame,
    notice_days: int = 7,
    reach_days: Mapping[str, int] = REACH_DAYS,
) -> DataFrame:
    """Return the days left until each account's last pull falls outside the lookback window.

    ``pull_tables`` must have ``account_id`` and ``pulled_at``; their latest pull date is used as
    today. Accounts of type ``other`` have no statements and are excluded. Institutions missing
    from ``reach_days`` default to its shortest lookback.
    """
    pulls = reduce(
        DataFrame.unionByName,
        [df.select("account_id", "pulled_at") for df in pull_tables],
    )
    latest = pulls.groupBy("account_id").agg(
        utc_day(F.max("pulled_at")).alias("last_pulled_on")
    )
    latest = checkpoint(latest)
    today = latest.agg(F.max("last_pulled_on")).scalar()
    lookback_cases = [
        F.when(F.col("institution") == name, days) for name, days in reach_days.items()
    ]
    lookback_days = F.coalesce(*lookback_cases, F.lit(min(reach_days.values())))
    days_left = F.col("days_left")
    status = (
        F.when(days_left.isNull(), "never_pulled")
        .when(days_left < 0, "losing_days")
        .when(days_left <= notice_days, "due")
        .otherwise("current")
    )
    return (
        accounts.filter(~F.col("account_type").eqNullSafe("other"))
        .join(latest, "account_id", "left")
        .withColumn("days_left", lookback_days - F.datediff(today, "last_pulled_on"))
        .select(
            "account_id",
            "holder_id",
            "last_pulled_on",
            "days_left",
            status.alias("status"),
        )
    )


def latest_card_rows(card_rows: DataFrame) -> DataFrame:
    """Return, for each card and date, the rows from the latest pull that contains that date.

    Card rows have no balance to distinguish a duplicate from a second, identical charge. Taking
    each day from a single pull avoids double counting, preserves identical charges, and prefers
    settled amounts.
    """
    day_key = ["account_id", "txn_date"]
    columns = [*ROW_KEY, "holder_id", *day_key, "merchant", "category", "amount"]
    rows = checkpoint(filter_valid_dates(card_rows).select(*columns, "pulled_at"))
    latest_pull = F.max(F.struct("pulled_at", "pull_id"))
    latest_pull_ids = rows.groupBy(*day_key).agg(
        latest_pull["pull_id"].alias("pull_id")
    )
    latest_rows = salted_join(
        rows.select(*columns), latest_pull_ids, [*day_key, "pull_id"], "left_semi"
    )
    return parse_card_amount(latest_rows.select(*columns).distinct())


def diff_card_pulls(card_rows: DataFrame) -> DataFrame:
    """Return charges whose row count differs between consecutive pulls on overlapping dates."""
    pull_key = ["account_id", "pull_id"]
    charge_key = ["txn_date", "merchant", "amount"]
    deduplicated = deduplicate_rows(
        card_rows, "account_id", "pulled_at", "date_text", "merchant", "amount"
    )
    parsed = parse_card_amount(filter_valid_dates(deduplicated)).select(
        *pull_key, "pulled_at", *charge_key
    )
    rows = stage(parsed).filter(F.col("amount").isNotNull())
    joined = salted_join(
        rows.select(*pull_key, *charge_key), _pair_consecutive_pulls(rows), pull_key
    )
    return (
        joined.filter(F.col("txn_date").between(F.col("from_date"), F.col("to_date")))
        .groupBy(
            "account_id",
            F.col("later").alias("pull_id"),
            *charge_key,
            "previous_pull_id",
        )
        .agg(
            F.count_if(~F.col("is_later")).alias("rows_before"),
            F.count_if("is_later").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )


def _pair_consecutive_pulls(rows: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive pulls, one per pull, with their date overlap."""
    pulls = rows.groupBy("account_id", "pull_id").agg(
        F.min("pulled_at").alias("pulled_at"),
        F.min("txn_date").alias("from_date"),
        F.max("txn_date").alias("to_date"),
    )
    pairs = with_previous_row(
        pulls,
        keys=["account_id"],
        order=["pulled_at", "pull_id"],
        block=F.floor(F.unix_seconds("pulled_at") / _SECONDS_PER_HOUR),
        carried=["from_date", "to_date"],
    ).filter(F.col("previous").isNotNull())

    def tag_pull(id_column: str, is_later: bool) -> Column:
        return F.struct(
            F.col(id_column).alias("pull_id"), F.lit(is_later).alias("is_later")
        )

    return pairs.select(
        "account_id",
        F.col("pull_id").alias("later"),
        F.col("previous.pull_id").alias("previous_pull_id"),
        F.greatest("from_date", "previous.from_date").alias("from_date"),
        F.least("to_date", "previous.to_date").alias("to_date"),
    ).select(
        "*",
        F.inline(F.array(tag_pull("previous_pull_id", False), tag_pull("later", True))),
    )
