"""Streaming ledger aggregates. Late-arriving rows update the period they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analysis.cash_flow import monthly_cash_flow
from ledgerloom.analysis.totals import spending_rows
from ledgerloom.functions.dates import week_start
from ledgerloom.functions.money import total
from ledgerloom.sources.incremental import by_month, unpartitioned
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.runner import STATE_STORE_PARTITIONS, StreamJob

WEEKS_PER_WINDOW = 4

_MONTHLY_TOTALS_SCHEMA = (
    "holder_id bigint, year int, month int, transaction_count bigint, total_income decimal(28,2),"
    " total_spending decimal(28,2), net_cash_flow decimal(28,2)"
)
_WINDOW_TOTALS_SCHEMA = (
    "category string, window_start date, txn_count bigint, spend decimal(28,2),"
    " max_spend decimal(18,2)"
)


def stream_monthly_cash_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each holder's monthly cash flow by adding every batch to the stored totals."""
    job = StreamJob(spark, "monthly_cash_flow", output_dir)
    month_partition = by_month(F.make_date("year", "month", F.lit(1)))
    monthly_totals = job.table(
        "months", _MONTHLY_TOTALS_SCHEMA, month_partition, "holder_id"
    )

    def add_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_totals = monthly_cash_flow(batch_df).drop("real_transaction_count")
        monthly_totals.add_up(batch_totals, ["holder_id", "year", "month"], batch_label)

    job.for_each_batch(stream_table(spark, data_dir, "ledger_history"), add_batch)
    return monthly_totals.read()


def stream_sliding_category_spending(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain category spending across holders in four-week sliding windows starting Mondays."""
    job = StreamJob(spark, "sliding_category_spending", output_dir)
    # Spark's window() operates on timestamps, so DST transitions would move dates between windows.
    window_starts = [
        F.date_sub(week_start("txn_date"), 7 * weeks)
        for weeks in range(WEEKS_PER_WINDOW)
    ]
    window_totals = (
        spending_rows(stream_table(spark, data_dir, "ledger_history"))
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy("category", "window_start")
        .agg(
            F.count("*").alias("txn_count"),
            total("spend").alias("spend"),
            F.max("spend").alias("max_spend"),
        )
    )
    table = job.table("windows", _WINDOW_TOTALS_SCHEMA, unpartitioned(), "window_start")
    return job.keep_current(
        table, window_totals, ["category", "window_start"], STATE_STORE_PARTITIONS
    )
