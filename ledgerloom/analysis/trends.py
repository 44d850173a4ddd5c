"""Spending and activity trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import (
    compute_daily_totals,
    compute_monthly_category_spend,
    compute_monthly_totals,
)
from ledgerloom.functions.dates import month_number, month_start
from ledgerloom.functions.entries import is_transaction
from ledgerloom.functions.money import TOTAL_TYPE, null_to_zero, safe_divide, total
from ledgerloom.operators.calendar import fill_with_zeros

MIN_MONTHS_FOR_TREND = 3


def monthly_spending_trend(ledger_df: DataFrame) -> DataFrame:
    """Compute each holder's month-over-month spending change, including months with no spend."""
    previous_spend = F.lag("spend").over(
        Window.partitionBy("holder_id").orderBy("month_start")
    )
    return (
        _get_zero_filled_monthly_spend(ledger_df)
        .withColumn("previous_spend", previous_spend)
        .withColumn(
            "spend_change", (F.col("spend") - F.col("previous_spend")).cast(TOTAL_TYPE)
        )
        .withColumn(
            "change_ratio", safe_divide(F.col("spend_change"), F.col("previous_spend"))
        )
    )


def fit_spending_trend_line(ledger_df: DataFrame) -> DataFrame:
    """Fit a least squares regression line to each holder's monthly spending.

    The holder's first and last months are excluded because they may be partial.
    """
    holder_window = Window.partitionBy("holder_id").orderBy("month_start")
    indexed_df = _get_zero_filled_monthly_spend(ledger_df).withColumns(
        {
            "number": F.row_number().over(holder_window) - 2,
            "is_last": F.lead("month_start").over(holder_window).isNull(),
        }
    )
    has_variance = F.min("spend") < F.max("spend")
    return (
        indexed_df.filter((F.col("number") >= 0) & ~F.col("is_last"))
        .groupBy("holder_id")
        .agg(
            F.count("*").alias("month_count"),
            safe_divide(F.sum("spend"), F.count("*")).alias("mean_spend"),
            F.regr_slope("spend", "number").alias("slope"),
            F.regr_intercept("spend", "number").alias("intercept"),
            F.when(has_variance, F.regr_r2("spend", "number")).alias("r_squared"),
        )
        .filter(F.col("month_count") >= MIN_MONTHS_FOR_TREND)
    )


def rolling_daily_trend(ledger_df: DataFrame) -> DataFrame:
    """Compute each holder's zero-filled daily spend and income with rolling 7- and 30-day sums.

    Each rolling sum is the difference of two cumulative sums, because a sliding window would
    re-aggregate its whole frame for every row.
    """
    daily_df = fill_with_zeros(
        compute_daily_totals(ledger_df), ["holder_id"], "txn_date", "day"
    )
    holder_window = Window.partitionBy("holder_id").orderBy("txn_date")
    cumulative_window = holder_window.rowsBetween(Window.unboundedPreceding, 0)

    def rolling_sum(measure: str, num_days: int) -> Column:
        cumulative_sum = F.col(f"{measure}_so_far")
        lagged_sum = null_to_zero(F.lag(cumulative_sum, num_days).over(holder_window))
        return (
            (cumulative_sum - lagged_sum)
            .cast(TOTAL_TYPE)
            .alias(f"{measure}_{num_days}d")
        )

    return daily_df.withColumns(
        {
            f"{measure}_so_far": F.sum(measure).over(cumulative_window)
            for measure in ("spend", "income")
        }
    ).select(
        *daily_df.columns,
        rolling_sum("spend", 7),
        rolling_sum("spend", 30),
        rolling_sum("income", 30),
    )


def compute_year_over_year(ledger_df: DataFrame) -> DataFrame:
    """Compare each category's monthly spend per spender with the same month a year earlier."""
    category_window = Window.partitionBy("category").orderBy(
        month_number("month_start")
    )
    return (
        compute_monthly_category_spend(ledger_df)
        .groupBy("category", "month_start")
        .agg(total("spend").alias("spend"), F.count("*").alias("spenders"))
        .withColumn("spend_per_holder", safe_divide(F.col("spend"), F.col("spenders")))
        .withColumn(
            "year_before",
            F.max("spend_per_holder").over(category_window.rangeBetween(-12, -12)),
        )
        .withColumn(
            "growth", safe_divide(F.col("spend_per_holder"), F.col("year_before"))
        )
    )


def compute_frequency_by_type(ledger_df: DataFrame) -> DataFrame:
    """Compute transaction count, active days and their mean gap per holder, type and month.

    A month's active days are stored as a bitmask, and its gaps sum to a single date difference.
    This shuffles one row per month instead of one per day.
    """
    day_bit = F.expr("shiftleft(1L, dayofmonth(txn_date))")
    monthly_df = (
        ledger_df.filter(is_transaction())
        .groupBy("holder_id", "txn_type", month_start("txn_date").alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("active_days"),
            F.min("txn_date").alias("first_day"),
            F.max("txn_date").alias("last_day"),
        )
        .repartition("holder_id")
    )
    month_window = Window.partitionBy("holder_id", "month_start")
    type_window = Window.partitionBy("holder_id", "txn_type").orderBy("month_start")
    previous_active_day = F.lag("last_day").over(type_window)
    total_gap_days = F.datediff(
        "last_day", F.coalesce(previous_active_day, "first_day")
    )
    gap_count = F.col("active_days") - previous_active_day.isNull().cast("int")
    return monthly_df.withColumns(
        {
            "share": safe_divide(
                F.col("txn_count"), F.sum("txn_count").over(month_window)
            ),
            "mean_gap_days": safe_divide(total_gap_days, gap_count),
        }
    ).drop("first_day", "last_day")


def _get_zero_filled_monthly_spend(ledger_df: DataFrame) -> DataFrame:
    monthly_df = compute_monthly_totals(ledger_df).drop("income")
    return fill_with_zeros(monthly_df, ["holder_id"], "month_start", "month")
