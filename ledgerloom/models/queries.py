"""Model queries, each of which reads its input table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger.stored import read_ledger
from ledgerloom.models import (
    balance_forecast,
    categories,
    decomposition,
    forecast,
    habits,
    segments,
)
from ledgerloom.sources.tables import read_table
from ledgerloom.statements.balances import daily_balances


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each purchase in the last 90 days, training on earlier card charges."""
    return categories.predict_recent_categories(read_ledger(spark, data_dir))


def category_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and precision per category, to show which predictions are reliable."""
    return categories.accuracy_by_category(predict_category(spark, data_dir))


def forecast_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's forecast and actual spending for the latest complete month."""
    return forecast.forecast_latest_complete_month(read_ledger(spark, data_dir))


def forecast_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank account's forecast and actual balance for the last 30 days."""
    balances = daily_balances(read_table(spark, data_dir, "bank_rows"))
    return balance_forecast.forecast_balances(balances)


def holder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holders into five segments by their share of spending in each category."""
    return segments.holder_segments(read_ledger(spark, data_dir))


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction against its holder's typical amounts, payees, categories and timing."""
    return habits.score_transactions(read_ledger(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spending and income as trend, weekly, monthly and yearly pattern, and remainder."""
    return decomposition.seasonal_decomposition(read_ledger(spark, data_dir))
