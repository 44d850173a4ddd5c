"""Streaming statement ingestion and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.sources.incremental import by_month, unpartitioned
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.statement_folders import stream_statement_folder
from ledgerloom.sources.tables import has_table, stream_table
from ledgerloom.statements import cleaning
from ledgerloom.statements.files import parse_file_records
from ledgerloom.statements.institutions import CARD
from ledgerloom.streaming.runner import STATE_STORE_PARTITIONS, StreamJob

_TRANSACTIONS_SCHEMA = (
    "holder_id bigint, txn_date date, description string, withdrawals decimal(18,2),"
    " deposits decimal(18,2), balance decimal(18,2)"
)
_QUARANTINE_SCHEMA = (
    "pull_id bigint, row_no bigint, holder_id bigint, account_id bigint, file string,"
    " reason string, raw_text string, date_text string, description string, withdrawals string,"
    " deposits string, balance string"
)
_HEALTH_SCHEMA = "institution string, pull_day date, row_count bigint, bad_dates bigint, bad_amounts bigint"


def stream_file_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append bank transactions from new statement files, skipping those already ingested.

    ``input_dir`` contains the ``statement_files`` table or is a landing directory for CSV files.
    Corrupt records and those with an unparseable date go to the ``quarantine`` table.
    """
    job = StreamJob(spark, "file_ingest", output_dir)
    day_key = ["holder_id", "txn_date"]
    transactions = job.table(
        "transactions", _TRANSACTIONS_SCHEMA, by_month("txn_date"), *day_key
    )
    quarantine = job.table("quarantine", _QUARANTINE_SCHEMA, unpartitioned(), "pull_id")

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        records = checkpoint(parse_file_records(batch_df))
        reason = F.when(F.col("corrupt"), "corrupt").otherwise("date")
        rejected = records.filter(cleaning.txn_date().isNull()).withColumn(
            "reason", reason
        )
        quarantine.append_unseen(rejected, cleaning.ROW_KEY, batch_label)
        accepted = cleaning.bank_transactions(records)
        transactions.append_unseen(accepted, cleaning.BANK_TRANSACTION_KEY, batch_label)

    if has_table(spark, input_dir, "statement_files"):
        file_stream = stream_table(spark, input_dir, "statement_files")
    else:
        file_stream = stream_statement_folder(spark, input_dir)
    job.for_each_batch(file_stream.filter(F.col("institution") != CARD), ingest_batch)
    return transactions.read()


def stream_ingest_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count ingested rows, invalid dates and invalid amounts per institution and pull date.

    A spike in invalid values is an early sign that an institution has changed its format.
    """
    job = StreamJob(spark, "ingest_health", output_dir)
    rows = cleaning.union_statements(
        stream_table(spark, data_dir, "bank_rows"),
        stream_table(spark, data_dir, "card_rows"),
    )
    bad_date_check, *bad_amount_checks = cleaning.bad_value_checks().values()
    counts = rows.groupBy("institution", utc_day("pulled_at").alias("pull_day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(bad_date_check).alias("bad_dates"),
        F.count_if(F.greatest(*bad_amount_checks)).alias("bad_amounts"),
    )
    table = job.table("health", _HEALTH_SCHEMA, unpartitioned(), "pull_day")
    return job.keep_current(
        table, counts, ["institution", "pull_day"], STATE_STORE_PARTITIONS
    )
