"""Reconcile bank statement balances against transaction amounts and forward-fill them over time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import (
    TOTAL_TYPE,
    null_to_zero,
    parse_money,
    safe_divide,
)
from ledgerloom.operators.calendar import forward_fill
from ledgerloom.operators.ordered import POSITION_BLOCK_BITS, position_block
from ledgerloom.statements.cleaning import ROW_KEY, filter_valid_dates, deduplicate_rows
from ledgerloom.statements.institutions import BANK_MONEY


def dated_balances(bank_rows: DataFrame) -> DataFrame:
    """Return the bank rows with a valid date and balance."""
    parsed_df = filter_valid_dates(bank_rows).withColumn(
        "balance", parse_money("balance")
    )
    return parsed_df.filter(F.col("balance").isNotNull())


def latest_balance() -> Column:
    """Aggregate `dated_balances` rows into a struct of the latest row's date, pull and balance.

    Ties on date go to the latest pull, then to the lowest ``row_no``, as pulls are newest first.
    """
    recency = F.bitwise_not("row_no").alias("recency")
    return F.max(F.struct("txn_date", "pulled_at", "pull_id", recency, "balance"))


def daily_balances(bank_rows: DataFrame) -> DataFrame:
    """Return each account's daily closing balance and number of consecutive days overdrawn."""
    closing_df = (
        dated_balances(bank_rows)
        .groupBy("account_id", F.col("txn_date").alias("as_of"))
        .agg(latest_balance()["balance"].alias("balance"))
    )
    account_window = Window.partitionBy("account_id").orderBy("balance_date")
    is_overdrawn = F.col("balance") < 0
    is_overdraft_start = is_overdrawn & ~F.lag(is_overdrawn, default=False).over(
        account_window
    )
    flagged_df = (
        closing_df.withColumn("balance_date", F.col("as_of"))
        .withColumn("turned", F.when(is_overdraft_start, F.col("as_of")))
        .withColumn("overdrawn_since", F.max("turned").over(account_window))
    )
    overdrawn_days = F.when(
        is_overdrawn, F.datediff("balance_date", "overdrawn_since") + 1
    ).otherwise(0)
    return forward_fill(flagged_df, ["account_id"], "balance_date", "day").select(
        "account_id",
        "balance_date",
        "balance",
        "as_of",
        overdrawn_days.cast("bigint").alias("overdrawn_days"),
    )


def find_overdraft_periods(bank_rows: DataFrame) -> DataFrame:
    """Return each period of consecutive overdrawn days, with its lowest and mean closing balance."""
    start_date = F.date_sub("balance_date", (F.col("overdrawn_days") - 1).cast("int"))
    return (
        daily_balances(bank_rows)
        .filter(F.col("balance") < 0)
        .groupBy("account_id", start_date.alias("from_date"))
        .agg(
            F.max("balance_date").alias("to_date"),
            F.count("*").alias("day_count"),
            F.min("balance").alias("lowest_balance"),
            safe_divide(F.sum("balance"), F.count("*")).alias("mean_balance"),
        )
    )


def month_end_balances(bank_rows: DataFrame) -> DataFrame:
    """Return each holder's total balance across all bank accounts at each month end.

    Totals are running sums of per-account deltas, so a dormant account never has to be
    forward-filled into the months in which it has no rows.
    """
    closing_df = (
        dated_balances(bank_rows)
        .groupBy("holder_id", "account_id", month_start("txn_date").alias("month"))
        .agg(latest_balance()["balance"].alias("balance"))
    )
    metrics = {
        "total_balance": F.col("balance"),
        "account_count": F.lit(1),
        "overdrawn_count": (F.col("balance") < 0).cast("int"),
    }
    account_window = Window.partitionBy("holder_id", "account_id").orderBy("month")
    holder_window = Window.partitionBy("holder_id").orderBy("month")
    totals_df = (
        closing_df.withColumns(metrics)
        .withColumns(
            {c: F.col(c) - F.zeroifnull(F.lag(c).over(account_window)) for c in metrics}
        )
        .groupBy("holder_id", "month")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumns({name: F.sum(name).over(holder_window) for name in metrics})
    )
    return forward_fill(totals_df, ["holder_id"], "month", "month").select(
        "holder_id",
        F.last_day("month").alias("month_end"),
        F.col("total_balance").cast(TOTAL_TYPE),
        "account_count",
        "overdrawn_count",
    )


def find_unreconciled_rows(
    bank_rows: DataFrame, block_bits: int = POSITION_BLOCK_BITS
) -> DataFrame:
    """Return the rows whose balance differs from the previous balance plus the net amount since.

    Pulls are partitioned into blocks of ``2 ** block_bits`` rows, so they can be any length. Only
    a block's oldest balance cannot be reconciled within the block. If there are multiple blocks, a
    second pass reconciles those balances using one row per block.
    """
    net_amount = null_to_zero(parse_money("deposits")) - F.abs(
        null_to_zero(parse_money("withdrawals"))
    )
    df = deduplicate_rows(bank_rows, "account_id", *BANK_MONEY).select(
        *ROW_KEY,
        "account_id",
        position_block("row_no", block_bits).alias("block"),
        parse_money("balance").alias("balance"),
        net_amount.alias("movement"),
    )
    block_window = Window.partitionBy("pull_id", "block").orderBy(F.desc("row_no"))
    snapshot = F.struct(
        "row_no",
        "account_id",
        "balance",
        F.col("moved").cast(TOTAL_TYPE).alias("moved"),
    )
    df = df.withColumn("moved", F.sum("movement").over(block_window)).withColumn(
        "shown", F.when(F.col("balance").isNotNull(), snapshot)
    )
    pairs_df = df.select(
        "pull_id", "shown", _previous_non_null("shown", block_window).alias("previous")
    )
    if not bank_rows.filter(~F.col("row_no").between(0, 2**block_bits - 1)).isEmpty():
        pairs_df = pairs_df.unionByName(_pairs_across_blocks(df))

    expected_balance = (
        F.col("previous.balance") + F.col("shown.moved") - F.col("previous.moved")
    )
    return pairs_df.select(
        "pull_id",
        "shown.row_no",
        "shown.account_id",
        F.col("previous.row_no").alias("previous_row_no"),
        "shown.balance",
        expected_balance.cast(TOTAL_TYPE).alias("expected_balance"),
        (F.col("shown.balance") - expected_balance)
        .cast(TOTAL_TYPE)
        .alias("difference"),
    ).filter(F.col("difference") != 0)


def _pairs_across_blocks(df: DataFrame) -> DataFrame:
    """Pair each block's oldest balance with the latest balance from the older blocks."""
    blocks_df = df.groupBy("pull_id", "block").agg(
        F.max("shown").alias("oldest"),
        F.min("shown").alias("newest"),
        F.sum("movement").alias("movement"),
    )
    pull_window = Window.partitionBy("pull_id").orderBy(F.desc("block"))

    def add_block_offset(name: str) -> Column:
        running_total = (
            F.col(f"{name}.moved") + F.col("moved_through") - F.col("movement")
        )
        return F.col(name).withField("moved", running_total.cast(TOTAL_TYPE))

    return blocks_df.withColumn(
        "moved_through", F.sum("movement").over(pull_window)
    ).select(
        "pull_id",
        add_block_offset("oldest").alias("shown"),
        _previous_non_null(add_block_offset("newest"), pull_window).alias("previous"),
    )


def _previous_non_null(column: Column | str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
