"""Per-account balance forecasting based on recurring income and expenses.

The daily balance change is modelled as the sum of a day-of-month component, a biweekly component
and a constant drift. The seasonal components are medians, so one-off payments are not projected
forward. There is one row per account and day, so the size of every window partition is bounded by
the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import checkpoint_with_metrics

# Residuals outside these per-account quantiles are outliers and are excluded from the drift.
_CLIP_QUANTILES = (0.02, 0.98)


def forecast_balances(
    daily_balances: DataFrame, horizon_days: int = 30, min_history_days: int = 90
) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier history, returning forecasts and actuals.

    Accounts with less than ``min_history_days`` of history before the cutoff are excluded.
    """
    balances = daily_balances.select("account_id", "balance_date", "balance")
    balances, metrics = checkpoint_with_metrics(balances, end=F.max("balance_date"))
    cutoff = F.date_sub(F.lit(metrics["end"]).cast("date"), horizon_days)
    day = F.col("balance_date")
    balance = F.col("balance")
    residual = F.col("rest")
    account_window = Window.partitionBy("account_id")
    ordered_window = account_window.orderBy(day)

    def seasonal_median(phase: Column) -> Column:
        return F.zeroifnull(
            F.percentile(residual, 0.5).over(Window.partitionBy("account_id", phase))
        )

    past_change = F.when(
        day <= cutoff, balance - F.lag(balance).over(ordered_window)
    ).cast("double")
    is_inlier = residual.between(F.col("limits")[0], F.col("limits")[1])
    drift = F.zeroifnull(F.avg(F.when(is_inlier, residual)).over(account_window))
    expected_change = F.sum(F.col("monthly") + F.col("biweekly") + F.col("drift")).over(
        ordered_window
    )
    return (
        balances.repartition("account_id")
        .withColumns(
            {
                "rest": past_change,
                "first_day": F.min(day).over(account_window),
                "cutoff_balance": F.max(F.when(day == cutoff, balance)).over(
                    account_window
                ),
            }
        )
        .filter(F.datediff(cutoff, "first_day") >= min_history_days)
        .withColumn("monthly", seasonal_median(F.dayofmonth(day)))
        .withColumn("rest", residual - F.col("monthly"))
        .withColumn("biweekly", seasonal_median(F.pmod(F.unix_date(day), F.lit(14))))
        .withColumn("rest", residual - F.col("biweekly"))
        .withColumn(
            "limits", F.percentile(residual, _CLIP_QUANTILES).over(account_window)
        )
        .withColumn("drift", drift)
        .filter(day > cutoff)
        .select(
            "account_id",
            day,
            "cutoff_balance",
            balance.alias("actual"),
            (F.col("cutoff_balance") + expected_change).alias("forecast"),
        )
    )
