"""Recurring transaction analyses: bills, price changes and income sources."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import get_spending_rows_with_payee
from ledgerloom.functions import entries
from ledgerloom.functions.money import safe_divide, total
from ledgerloom.ledger.transfers import own_transfers
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources.scratch import checkpoint

# Inclusive (min, max) number of days between consecutive payments for each cadence.
CADENCES = {"weekly": (6, 8), "biweekly": (13, 16), "monthly": (26, 35)}
MIN_PAYMENT_DAYS = 4
MIN_SHARE_ON_SCHEDULE = 0.75

_SERIES_KEYS = ["holder_id", "payee"]


def recurring_payments(ledger: DataFrame) -> DataFrame:
    """Find monthly payments, such as rent, with their date range and median and latest amounts."""
    amount_rank = F.row_number().over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("amount")
    )
    is_median = amount_rank == F.ceil(F.col("day_count") / 2)
    return (
        _get_monthly_payment_days(ledger)
        .withColumn("median", F.when(is_median, F.col("amount")))
        .groupBy(*_SERIES_KEYS, "day_count")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.max("median").alias("typical_spend"),
            F.max_by("amount", "txn_date").alias("last_spend"),
        )
    )


def detect_price_changes(ledger: DataFrame) -> DataFrame:
    """Detect when a monthly payment changed from one stable price to another.

    A price is stable after two consecutive payments, so one-off charges and holds are ignored.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("txn_date")
    new_price = F.col("amount")
    old_price = F.lag("amount").over(series_window)
    is_old_stable = old_price == F.lag("amount", 2).over(series_window)
    is_new_stable = F.lead("amount").over(series_window) == new_price
    payments = _get_monthly_payment_days(ledger).select(
        *_SERIES_KEYS,
        F.col("txn_date").alias("changed_on"),
        old_price.alias("old_spend"),
        new_price.alias("new_spend"),
        safe_divide(new_price - old_price, old_price).alias("change_ratio"),
        (is_old_stable & (new_price != old_price) & is_new_stable).alias("is_change"),
    )
    return payments.filter("is_change").drop("is_change")


def forecast_next_bills(ledger: DataFrame, as_of: date | None = None) -> DataFrame:
    """Forecast each monthly payment's next due date at ``as_of`` (default: the ledger's last date).

    The status is ``upcoming`` until the maximum monthly gap has elapsed since the last payment.
    After that it is ``holder_left`` if the holder has had no ledger rows for at least that long.
    Otherwise it is ``missed`` for one more such interval, and then ``ended``.
    """
    max_gap_days = CADENCES["monthly"][1]
    if as_of:
        ledger = ledger.filter(F.col("txn_date") <= as_of)
    last_seen = checkpoint(
        ledger.groupBy("holder_id").agg(F.max("txn_date").alias("last_seen"))
    )
    as_of_date = F.lit(as_of or last_seen.agg(F.max("last_seen")).first()[0]).cast(
        "date"
    )
    days_since_payment = F.datediff(as_of_date, "last_date")
    status = (
        F.when(days_since_payment < max_gap_days, "upcoming")
        .when(F.datediff(as_of_date, "last_seen") >= max_gap_days, "holder_left")
        .when(days_since_payment < 2 * max_gap_days, "missed")
        .otherwise("ended")
    )
    return salted_join(
        checkpoint(recurring_payments(ledger)), last_seen, ["holder_id"]
    ).select(
        *_SERIES_KEYS,
        as_of_date.alias("as_of"),
        F.add_months("last_date", 1).alias("due_date"),
        F.col("typical_spend").alias("expected_spend"),
        status.alias("status"),
    )


def summarize_income_sources(ledger: DataFrame) -> DataFrame:
    """Summarize income and cadence per holder and payer, excluding own-account transfers."""
    transfers = own_transfers(ledger).select(F.col("deposit_id").alias("entry_id"))
    deposits = ledger.filter((entries.income() > 0) & entries.has_payee())
    income = deposits.join(transfers, "entry_id", "left_anti").withColumn(
        "payee", entries.payee()
    )
    day_count = F.count("*")
    cadence_cases = [
        F.when(
            _is_regular(day_count, F.count_if(F.col("gap").between(*gap_range))), name
        )
        for name, gap_range in CADENCES.items()
    ]
    by_payer = _aggregate_daily_payments(income).groupBy(
        "holder_id", F.col("payee").alias("payer")
    )
    return by_payer.agg(
        day_count.alias("day_count"),
        total("amount").alias("income"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.coalesce(*cadence_cases, F.lit("irregular")).alias("cadence"),
    )


def _aggregate_daily_payments(df: DataFrame) -> DataFrame:
    """Sum ``amount`` per holder, payee and day, and add the ``gap`` since the previous payment."""
    daily_totals = df.groupBy(*_SERIES_KEYS, "txn_date").agg(
        total(F.abs("amount")).alias("amount")
    )
    previous_date = F.lag("txn_date").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("txn_date")
    )
    return daily_totals.withColumn("gap", F.datediff("txn_date", previous_date))


def _get_monthly_payment_days(ledger: DataFrame) -> DataFrame:
    """Return the payment days of each monthly holder-payee series, with its ``day_count``."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    payments = _aggregate_daily_payments(
        get_spending_rows_with_payee(ledger)
    ).withColumns(
        {
            "day_count": F.count("*").over(series_window),
            "on_schedule": F.count_if(F.col("gap").between(*CADENCES["monthly"])).over(
                series_window
            ),
        }
    )
    return payments.filter(_is_regular(F.col("day_count"), F.col("on_schedule")))


def _is_regular(day_count: Column, gaps_on_schedule: Column) -> Column:
    return (day_count >= MIN_PAYMENT_DAYS) & (
        gaps_on_schedule >= MIN_SHARE_ON_SCHEDULE * (day_count - 1)
    )
