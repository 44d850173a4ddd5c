"""Monthly, weekly and total cash flow: income versus spending."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import compute_monthly_totals
from ledgerloom.functions.dates import month_number, week_start
from ledgerloom.functions.entries import (
    cash_flow_totals,
    is_transaction,
    year_and_month,
)
from ledgerloom.functions.money import TOTAL_TYPE, safe_divide, total
from ledgerloom.ledger.transfers import find_internal_entries

_CASH_FLOW_COLUMNS = ("total_income", "total_spending", "net_cash_flow")


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute cash flow and row counts, with and without filler rows, per holder and month."""
    return ledger.groupBy("holder_id", *year_and_month()).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_transaction()).alias("real_transaction_count"),
        *cash_flow_totals(),
    )


def compute_weekly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute each holder's weekly cash flow, running net and week-over-week spending change."""
    by_week = ledger.groupBy("holder_id", week_start("txn_date").alias("week_start"))
    holder_window = Window.partitionBy("holder_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(holder_window)) == 7
    )
    spending_change = F.col("total_spending") - F.lag("total_spending").over(
        holder_window
    )
    return by_week.agg(*cash_flow_totals()).withColumns(
        {
            "running_net": F.sum("net_cash_flow").over(holder_window).cast(TOTAL_TYPE),
            "spending_change": F.when(is_consecutive_week, spending_change).cast(
                TOTAL_TYPE
            ),
        }
    )


def compute_savings_rate(ledger: DataFrame) -> DataFrame:
    """Compute each holder's monthly and rolling three-month savings rate (savings / income)."""
    monthly = compute_monthly_totals(ledger).select(
        "holder_id", "month_start", "income", "spend"
    )
    window_3m = Window.partitionBy("holder_id").orderBy(month_number("month_start"))
    window_3m = window_3m.rangeBetween(-2, 0)
    return monthly.withColumn(
        "savings", (F.col("income") - F.col("spend")).cast(TOTAL_TYPE)
    ).withColumns(
        {
            "savings_rate": safe_divide(F.col("savings"), F.col("income")),
            "rate_3m": safe_divide(
                F.sum("savings").over(window_3m), F.sum("income").over(window_3m)
            ),
        }
    )


def cash_flow_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up cash flow across all holders by month, quarter and year.

    The result includes a grand total row even if the ledger is empty.
    """
    levels = ["year", "quarter", "month"]
    # Pre-aggregate by month, because rollup duplicates its input once per level.
    monthly_totals = (
        ledger.filter(is_transaction())
        .groupBy("holder_id", F.quarter("txn_date").alias("quarter"), *year_and_month())
        .agg(F.count("*").alias("txn_count"), *cash_flow_totals())
    )
    # Add a placeholder row so the rollup emits a grand total even for empty input.
    placeholder = ledger.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("txn_count")
    )
    rollup_totals = (
        monthly_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            _get_rollup_grain(levels).alias("grain"),
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("holder_id").alias("holder_count"),
            *[total(name).alias(name) for name in _CASH_FLOW_COLUMNS],
        )
    )
    return rollup_totals.filter(
        (F.col("txn_count") > 0) | (F.col("grain") == "total")
    ).select("grain", *levels, "txn_count", "holder_count", *_CASH_FLOW_COLUMNS)


def cash_flow_without_transfers(ledger: DataFrame) -> DataFrame:
    """Compute monthly cash flow excluding own-account transfers and card bill payments.

    These internal entries would double-count money. They are aggregated and subtracted from the
    totals to avoid joining them back to the ledger.
    """

    def aggregate_by_month(df: DataFrame, count_expr: Column) -> DataFrame:
        by_month = df.groupBy("holder_id", *year_and_month())
        return by_month.agg(count_expr.alias("internal_count"), *cash_flow_totals())

    internal_totals = aggregate_by_month(find_internal_entries(ledger), F.count("*"))
    return (
        aggregate_by_month(ledger, F.lit(0))
        .unionByName(
            internal_totals.withColumns(
                {name: -F.col(name) for name in _CASH_FLOW_COLUMNS}
            )
        )
        .groupBy("holder_id", "year", "month")
        .agg(
            F.sum("internal_count").alias("internal_count"),
            *[total(name).alias(name) for name in _CASH_FLOW_COLUMNS],
        )
    )


def _get_rollup_grain(levels: list[str]) -> Column:
    """Return the name of the finest grouping level of each rollup row."""
    grain_cases = [F.when(F.grouping(level) == 0, level) for level in reversed(levels)]
    return F.coalesce(*grain_cases, F.lit("total"))
