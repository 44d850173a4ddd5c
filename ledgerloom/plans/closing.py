"""The monthly close: refresh the ledger, analyse the written output and summarise the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analysis.budgets import budget_variance
from ledgerloom.analysis.cash_flow import monthly_cash_flow
from ledgerloom.analysis.credit import credit_utilization
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.money import total
from ledgerloom.ledger.stored import read_ledger_output
from ledgerloom.ledger.transfers import own_transfers
from ledgerloom.plans.job import Job
from ledgerloom.plans.refresh import monthly_ledger_refresh
from ledgerloom.sources.tables import read_table

_HOLDER_MONTH_KEY = ["holder_id", "month_start"]


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_dir: str | None = None,
    budgets_dir: str | None = None,
    accounts_dir: str | None = None,
) -> DataFrame:
    """Refresh the ledger, then summarise its cash flow, transfers, budgets and cards by month.

    Statement rows are read from ``data_dir``, which is also the default for the other inputs.
    """
    output_dir = Job(spark, "monthly-close", output_dir).folder
    monthly_ledger_refresh(spark, data_dir, output_dir, ledger_dir)
    return analyse_ledger(
        spark, output_dir, budgets_dir or data_dir, accounts_dir or data_dir
    )


def analyse_ledger(
    spark: SparkSession, output_dir: str, budgets_dir: str, accounts_dir: str
) -> DataFrame:
    """Run the analysis step of `monthly_close` on a ledger already written to ``output_dir``.

    Each analysis is written in full under ``analyses``, and the summary as ``monthly_close``.
    """
    job = Job(spark, "monthly-close", output_dir)
    ledger_df = read_ledger_output(spark, output_dir)
    accounts_df = read_table(spark, accounts_dir, "accounts")
    budgets_df = read_table(spark, budgets_dir, "budgets")
    analyses = {
        "monthly_cash_flow": partial(monthly_cash_flow, ledger_df),
        "own_transfers": partial(own_transfers, ledger_df),
        "budget_variance": partial(budget_variance, ledger_df, budgets_df),
        "credit_utilization": partial(credit_utilization, ledger_df, accounts_df),
    }

    def publish_analysis(name: str) -> DataFrame:
        return job.publish_table(f"analyses/{name}", analyses[name]())

    results = job.run_together(*[partial(publish_analysis, name) for name in analyses])
    return job.publish_table(
        "monthly_close", _build_monthly_summary(*results, accounts_df)
    )


def _build_monthly_summary(
    cash_flow_df: DataFrame,
    transfers_df: DataFrame,
    variances_df: DataFrame,
    utilization_df: DataFrame,
    accounts_df: DataFrame,
) -> DataFrame:
    transfer_groups = transfers_df.groupBy(
        "holder_id", month_start("txn_date").alias("month_start")
    )
    over_budget_groups = variances_df.filter(F.col("status") == "over").groupBy(
        *_HOLDER_MONTH_KEY
    )
    card_groups = utilization_df.join(accounts_df, "account_id").groupBy(
        *_HOLDER_MONTH_KEY
    )
    over_budget_aggs = F.count("*").alias("over_count"), total("variance").alias(
        "over_total"
    )
    return (
        cash_flow_df.withColumn("month_start", F.make_date("year", "month", F.lit(1)))
        .select(*_HOLDER_MONTH_KEY, "total_income", "total_spending")
        .join(
            transfer_groups.agg(total("amount").alias("transfer_total")),
            _HOLDER_MONTH_KEY,
            "left",
        )
        .join(over_budget_groups.agg(*over_budget_aggs), _HOLDER_MONTH_KEY, "left")
        .fillna(0, ["transfer_total", "over_count", "over_total"])
        .join(
            card_groups.agg(F.max("utilization").alias("max_utilization")),
            _HOLDER_MONTH_KEY,
            "left",
        )
    )
