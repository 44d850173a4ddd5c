"""Credit card metrics: share of spending, utilization and debt aging."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.entries import CREDIT, card_totals, has_type, spend
from ledgerloom.functions.money import AMOUNT_TYPE, TOTAL_TYPE, safe_divide, total, zero
from ledgerloom.operators.balancing import is_skewed_key, key_bucket, partition_by_key
from ledgerloom.operators.calendar import fill_with_zeros
from ledgerloom.operators.ordered import position_block, running_sums, with_nearest
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics

# Amounts are whole cents, so a running-total range of this width holds at most a million rows.
_DOLLARS_PER_BLOCK = 10_000

_CARD_KEYS = ["account_id"]
_ENTRY_SORT_COLUMNS = ["txn_date", "entry_id"]


def credit_ratio(ledger: DataFrame) -> DataFrame:
    """Compute each holder's monthly and cumulative ratio of card spending to total spending."""
    monthly_totals = ledger.groupBy(
        "holder_id", month_start("txn_date").alias("month_start")
    ).agg(
        total(F.when(has_type(CREDIT), spend())).alias("card_spend"),
        total(spend()).alias("total_spend"),
    )
    window = Window.partitionBy("holder_id").orderBy("month_start")
    card_spend = F.col("card_spend")
    total_spend = F.col("total_spend")
    return monthly_totals.withColumns(
        {
            "credit_ratio": safe_divide(card_spend, total_spend),
            "ratio_to_date": safe_divide(
                F.sum(card_spend).over(window), F.sum(total_spend).over(window)
            ),
        }
    )


def credit_utilization(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each card's month-end outstanding balance and credit limit utilization."""
    monthly_totals = (
        ledger.filter(has_type(CREDIT) & F.col("account_id").isNotNull())
        .groupBy("account_id", month_start("txn_date").alias("month_start"))
        .agg(*card_totals(F.col("amount")))
    )
    window = Window.partitionBy("account_id").orderBy("month_start")
    balance = (
        F.sum(F.col("charges") - F.col("repayments")).over(window).cast(TOTAL_TYPE)
    )
    limits = accounts.filter(F.col("credit_limit") > 0).select(
        "account_id", "credit_limit"
    )
    return (
        fill_with_zeros(monthly_totals, ["account_id"], "month_start", "month")
        .withColumn("owed", balance)
        .join(limits, "account_id", "left")
        .withColumn("utilization", safe_divide(F.col("owed"), F.col("credit_limit")))
        .drop("credit_limit")
    )


def card_debt_aging(ledger: DataFrame) -> DataFrame:
    """Compute each card charge's ``unpaid`` amount, settling repayment and days outstanding.

    Repayments and refunds are allocated to a card's charges in FIFO order, with any surplus carried
    forward. Charges that are not fully repaid are aged to the ledger's last date. No iteration is
    needed: a charge is settled by the first repayment whose running total is at least the running
    total of charges.

    Each card's rows are shuffled once. Only skewed cards are split into blocks.
    """
    is_card_row = (
        has_type(CREDIT) & F.col("account_id").isNotNull() & (F.col("amount") != 0)
    )
    bucket_sizes, last_day = _get_bucket_sizes_and_last_day(ledger, is_card_row)
    card_entries = ledger.filter(is_card_row).select(
        *_CARD_KEYS, *_ENTRY_SORT_COLUMNS, "amount"
    )
    is_skewed = is_skewed_key(_CARD_KEYS, bucket_sizes)

    unskewed = partition_by_key(
        card_entries.filter(~is_skewed), _CARD_KEYS, sum(bucket_sizes.values())
    )
    unskewed_aging = _compute_charge_aging(_add_running_totals(unskewed), last_day)

    entry_block = F.struct("txn_date", position_block("entry_id"))
    amount_block = F.floor(F.col("reach") / _DOLLARS_PER_BLOCK)
    skewed = checkpoint(card_entries.filter(is_skewed))
    skewed_aging = _compute_charge_aging(
        checkpoint(_add_running_totals(skewed, entry_block)), last_day, amount_block
    )
    return unskewed_aging.unionByName(skewed_aging)


def _get_bucket_sizes_and_last_day(
    ledger: DataFrame, is_card_row: Column
) -> tuple[dict[int, int], Column]:
    """Return the card row count per `key_bucket` and the full ledger's last date in one pass."""
    bucket_stats = ledger.groupBy(
        F.when(is_card_row, key_bucket(_CARD_KEYS)).alias("bucket")
    ).agg(F.count("*").alias("size"), F.max("txn_date").alias("last_day"))
    bucket_stats, metrics = checkpoint_with_metrics(
        bucket_stats, last_day=F.max("last_day")
    )
    bucket_sizes = bucket_stats.filter(F.col("bucket").isNotNull()).select(
        "bucket", "size"
    )
    return dict(bucket_sizes.collect()), F.lit(metrics["last_day"]).cast("date")


def _add_running_totals(df: DataFrame, block: Column | None = None) -> DataFrame:
    """Add ``reach`` (the card's inclusive running total of charges or repayments) and ``unpaid``."""
    amount = F.col("amount")
    values = {
        "charged": F.greatest(amount, zero()),
        "repaid": F.greatest(-amount, zero()),
    }
    previous_total = F.when(amount < 0, F.col("repaid_before")).otherwise(
        F.col("charged_before")
    )
    running_total = (previous_total + F.abs(amount)).cast(TOTAL_TYPE)
    outstanding = F.greatest(
        running_total - F.col("repaid_total").cast(TOTAL_TYPE), zero()
    )
    return running_sums(df, _CARD_KEYS, _ENTRY_SORT_COLUMNS, block, values).select(
        *df.columns,
        running_total.alias("reach"),
        F.least(amount, outstanding).cast(AMOUNT_TYPE).alias("unpaid"),
    )


def _compute_charge_aging(
    df: DataFrame, last_day: Column, block: Column | None = None
) -> DataFrame:
    """Age each charge by matching it to the first repayment with an equal or higher running total.

    Expects the output of `_add_running_totals`.
    """
    is_repayment = F.col("amount") < 0
    matched = with_nearest(
        df.withColumn("is_repayment", is_repayment),
        keys=_CARD_KEYS,
        order=["reach", "is_repayment"],
        block=block,
        values={"repayment": F.when(is_repayment, F.struct(*_ENTRY_SORT_COLUMNS))},
    )
    days_owed = F.datediff(F.coalesce("repayment_after.txn_date", last_day), "txn_date")
    return matched.filter(~is_repayment).select(
        "entry_id",
        "account_id",
        "txn_date",
        "amount",
        "unpaid",
        F.col("repayment_after.entry_id").alias("settled_by"),
        F.greatest(days_owed, F.lit(0)).alias("days_owed"),
    )
