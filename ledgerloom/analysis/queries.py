"""Analysis queries that read their input tables from ``data_dir``.

Queries that need a table besides the ledger also accept ``ledger_dir`` to read the ledger from a
different location, such as a job's output directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analysis import (
    cash_flow,
    categories,
    credit,
    estimates,
    payees,
    recurring,
    runway,
    seasons,
    sizes,
    trends,
)
from ledgerloom.ledger.stored import read_ledger
from ledgerloom.sources.tables import read_table, read_tables


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly transaction counts, income, spending and net cash flow."""
    return cash_flow.monthly_cash_flow(read_ledger(spark, data_dir))


def weekly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's weekly cash flow, running net and week-over-week spending change."""
    return cash_flow.compute_weekly_cash_flow(read_ledger(spark, data_dir))


def savings_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly and rolling three-month savings rate."""
    return cash_flow.compute_savings_rate(read_ledger(spark, data_dir))


def cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cash flow across all holders, with quarterly, yearly and grand totals."""
    return cash_flow.cash_flow_rollup(read_ledger(spark, data_dir))


def cash_flow_without_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cash flow excluding own-account transfers and card bill payments."""
    return cash_flow.cash_flow_without_transfers(read_ledger(spark, data_dir))


def monthly_spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly spending and month-over-month change."""
    return trends.monthly_spending_trend(read_ledger(spark, data_dir))


def spending_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each holder's monthly spending to identify rising spend."""
    return trends.fit_spending_trend_line(read_ledger(spark, data_dir))


def rolling_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spending and income with trailing sums for line charts."""
    return trends.rolling_daily_trend(read_ledger(spark, data_dir))


def year_over_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending per holder and category year over year to control for seasonality."""
    return trends.compute_year_over_year(read_ledger(spark, data_dir))


def frequency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly transaction frequency by type."""
    return trends.compute_frequency_by_type(read_ledger(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's spending and income seasonality by month of year and by weekday."""
    return seasons.compute_seasonality(read_ledger(spark, data_dir))


def spending_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending across all holders by month and weekday for a heatmap."""
    return seasons.spending_heatmap(read_ledger(spark, data_dir))


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's spending per category, with shares for a pie or bar chart."""
    return categories.spending_by_category(read_ledger(spark, data_dir))


def net_spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category spending net of own-account transfers, card bill payments and refunds."""
    return categories.net_spending_by_category(read_ledger(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's top three spending categories per month."""
    return categories.get_top_categories(read_ledger(spark, data_dir))


def peer_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each holder's spending among holders with spending in the same category and month."""
    return categories.peer_spending_rank(read_ledger(spark, data_dir))


def fill_category_by_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories for debit purchases from card charges to the same payee."""
    return categories.fill_category_by_payee(read_ledger(spark, data_dir))


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's top ten payees by total spend."""
    return payees.top_payees(read_ledger(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each holder's roughly monthly payments, such as rent and subscriptions."""
    return recurring.recurring_payments(read_ledger(spark, data_dir))


def recurring_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a recurring payment changed from one stable price to another."""
    return recurring.detect_price_changes(read_ledger(spark, data_dir))


def upcoming_bills(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Forecast each monthly payment's next due date and flag missed or ended payments."""
    return recurring.forecast_next_bills(read_ledger(spark, data_dir), as_of)


def income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total income and payment cadence per holder and payer."""
    return recurring.summarize_income_sources(read_ledger(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate charges and the excess amount charged."""
    return payees.find_duplicate_charges(read_ledger(spark, data_dir))


def payee_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payee name variants under their most common spelling."""
    return payees.cluster_payee_spellings(read_ledger(spark, data_dir))


def average_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts per holder and transaction type: mean, exact median, spread and maximum."""
    return sizes.summarize_amounts_by_type(read_ledger(spark, data_dir))


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than three standard deviations above their holder's mean."""
    return sizes.find_large_transactions(read_ledger(spark, data_dir))


def clipped_spend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's baseline spend by iteratively sigma-clipping high outliers."""
    return sizes.compute_sigma_clipped_baseline(read_ledger(spark, data_dir))


def credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's monthly and cumulative ratio of card spending to total spending."""
    return credit.credit_ratio(read_ledger(spark, data_dir))


def credit_utilization(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each card's month-end credit limit utilization."""
    ledger = read_ledger(spark, ledger_dir or data_dir)
    return credit.credit_utilization(ledger, read_table(spark, data_dir, "accounts"))


def card_debt_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card charge's days outstanding and unpaid amount, assuming FIFO repayment."""
    return credit.card_debt_aging(read_ledger(spark, data_dir))


def cash_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days each holder's latest balances cover at their recent daily spend."""
    return runway.compute_cash_runway(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of spend per category and month."""
    return estimates.estimate_spend_quantiles(read_ledger(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct holder and payee counts per category."""
    return estimates.estimate_distinct_counts(read_ledger(spark, data_dir))


def frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent payees (heavy hitters) with estimated transaction counts."""
    return estimates.frequent_payees(read_ledger(spark, data_dir))
