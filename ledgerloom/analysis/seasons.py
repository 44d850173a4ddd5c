"""Spending seasonality by month of year and by weekday."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import entries
from ledgerloom.functions.money import safe_divide, total

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Weekdays are numbered from 0 for Sunday. Day 0 of the epoch, 1 January 1970, was a Thursday.
_EPOCH_WEEKDAY = 4


def spending_heatmap(ledger: DataFrame) -> DataFrame:
    """Pivot monthly spending across all holders into one column per weekday."""
    daily_totals = ledger.groupBy("txn_date").agg(F.sum(entries.spend()).alias("spend"))
    weekday_totals = [
        total(F.when(F.weekday("txn_date") == index, F.col("spend"))).alias(name)
        for index, name in enumerate(WEEKDAY_NAMES)
    ]
    by_month = daily_totals.groupBy(*entries.year_and_month())
    return by_month.agg(*weekday_totals, total("spend").alias("total_spend"))


def compute_seasonality(ledger: DataFrame) -> DataFrame:
    """Compute each holder's mean daily spending and income by month of year and by weekday.

    Days without rows count as 0. Day counts are calculated from the holder's first and last dates,
    so each holder needs at most 84 aggregate rows (12 months x 7 weekdays).
    """
    month = F.month("txn_date")
    weekday = F.dayofweek("txn_date") - 1
    cell_totals = ledger.groupBy(
        "holder_id", month.alias("month"), weekday.alias("weekday")
    ).agg(
        total(entries.spend()).cast("double").alias("spend"),
        total(entries.income()).cast("double").alias("income"),
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
    )
    cell_struct = F.struct("month", "weekday", "spend", "income")
    holder_stats = cell_totals.groupBy("holder_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sort_array(F.collect_list(cell_struct)).alias("cells"),
    )
    span_days = F.datediff("last_day", "first_day") + 1
    periods = F.concat(
        F.transform(
            F.lit(list(range(1, 13))),
            lambda n: _build_period_struct("month", n, _count_days_in_month(n)),
        ),
        F.transform(
            F.lit(list(range(7))),
            lambda n: _build_period_struct("weekday", n, _count_days_on_weekday(n)),
        ),
    )
    mean_spend = safe_divide(F.col("spend"), F.col("day_count"))
    return (
        holder_stats.withColumn(
            "daily_spend", _sum_array(F.col("cells.spend")) / span_days
        )
        .select("holder_id", "daily_spend", F.inline(periods))
        .filter(F.col("day_count") > 0)
        .select(
            "holder_id",
            "period_kind",
            "period_no",
            "day_count",
            mean_spend.alias("mean_spend"),
            safe_divide(F.col("income"), F.col("day_count")).alias("mean_income"),
            safe_divide(mean_spend, F.col("daily_spend")).alias("spend_index"),
        )
    )


def _build_period_struct(
    period_kind: str, period_number: Column, day_count: Column
) -> Column:
    period_cells = F.filter("cells", lambda cell: cell[period_kind] == period_number)
    return F.struct(
        F.lit(period_kind).alias("period_kind"),
        period_number.alias("period_no"),
        day_count.cast("bigint").alias("day_count"),
        _sum_array(period_cells["spend"]).alias("spend"),
        _sum_array(period_cells["income"]).alias("income"),
    )


def _count_days_in_month(month: Column) -> Column:
    """Count the days from ``first_day`` through ``last_day`` that fall in ``month`` of any year."""

    def count_overlap_days(year: Column) -> Column:
        start = F.make_date(year, month, F.lit(1))
        days = F.datediff(
            F.least(F.last_day(start), "last_day"), F.greatest(start, "first_day")
        )
        return F.greatest(days + 1, F.lit(0))

    return _sum_array(
        F.transform(
            F.sequence(F.year("first_day"), F.year("last_day")), count_overlap_days
        )
    )


def _count_days_on_weekday(weekday: Column) -> Column:
    """Count the days from ``first_day`` through ``last_day`` that fall on ``weekday``."""

    def count_occurrences_through(epoch_day: Column) -> Column:
        return F.floor((epoch_day + _EPOCH_WEEKDAY - weekday) / 7)

    first_day = F.unix_date("first_day")
    last_day = F.unix_date("last_day")
    return count_occurrences_through(last_day) - count_occurrences_through(
        first_day - 1
    )


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
