"""Maintain each account's current state, even when pulls arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.entries import card_totals
from ledgerloom.sources.incremental import by_month, unpartitioned
from ledgerloom.sources.scratch import checkpoint
from ledgerloom.sources.tables import stream_table
from ledgerloom.statements.balances import dated_balances, latest_balance
from ledgerloom.statements.cleaning import (
    ROW_KEY,
    filter_valid_dates,
    deduplicate_rows,
    parse_card_amount,
)
from ledgerloom.streaming.runner import StreamJob

_CARD_DAY_KEY = ["account_id", "txn_date"]
_CARD_ROWS_SCHEMA = (
    "pull_id bigint, row_no bigint, account_id bigint, txn_date date, pulled_at timestamp,"
    " amount decimal(18,2)"
)
_CARD_DAYS_SCHEMA = (
    "account_id bigint, txn_date date, pull_id bigint, txn_count bigint, charges decimal(28,2),"
    " repayments decimal(28,2)"
)
_BALANCES_SCHEMA = (
    "account_id bigint, as_of date, balance decimal(18,2), pull_id bigint,"
    " lowest_balance decimal(18,2)"
)


def stream_card_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each card's daily totals, using the latest pull that contains each date.

    A pull's rows can span batches or be redelivered, so they are deduplicated into a separate
    narrow table. Totals for the dates affected by a batch are recomputed from that table.
    """
    job = StreamJob(spark, "card_upsert", output_dir)
    seen_rows = job.table(
        "rows", _CARD_ROWS_SCHEMA, by_month("txn_date"), *_CARD_DAY_KEY
    )
    daily_totals = job.table(
        "days", _CARD_DAYS_SCHEMA, by_month("txn_date"), *_CARD_DAY_KEY
    )

    def upsert_daily_totals(batch_df: DataFrame, batch_label: str) -> None:
        deduplicated = deduplicate_rows(
            batch_df, "account_id", "pulled_at", "date_text", "amount"
        )
        changes = seen_rows.locate(parse_card_amount(filter_valid_dates(deduplicated)))
        seen_rows.append_unseen(changes, ROW_KEY, batch_label)
        affected_keys = checkpoint(changes.rows.select(*_CARD_DAY_KEY).distinct())
        rows = seen_rows.read(changes.partitions).join(
            affected_keys, _CARD_DAY_KEY, "left_semi"
        )
        daily_totals.upsert(_latest_pull_totals(rows), _CARD_DAY_KEY, batch_label)

    job.for_each_batch(stream_table(spark, data_dir, "card_rows"), upsert_daily_totals)
    return daily_totals.read()


def stream_latest_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stores: int | None = None,
) -> DataFrame:
    """Maintain each bank account's latest and lowest known balance.

    The state holds one row per account across ``stores`` state store partitions. The partition
    count is fixed by the first run and defaults to that run's number of cores.
    """
    job = StreamJob(spark, "latest_balance", output_dir)
    balances = (
        dated_balances(stream_table(spark, data_dir, "bank_rows"))
        .groupBy("account_id")
        .agg(latest_balance().alias("latest"), F.min("balance").alias("lowest_balance"))
        .select(
            "account_id",
            F.col("latest.txn_date").alias("as_of"),
            "latest.*",
            "lowest_balance",
        )
    )
    table = job.table("balances", _BALANCES_SCHEMA, unpartitioned(), "account_id")
    stores = stores or spark.sparkContext.defaultParallelism
    return job.keep_current(table, balances, ["account_id"], stores)


def _latest_pull_totals(rows: DataFrame) -> DataFrame:
    pull_totals = rows.groupBy(*_CARD_DAY_KEY, "pull_id").agg(
        F.max("pulled_at").alias("pulled_at"),
        F.count("*").alias("txn_count"),
        *card_totals(F.col("amount")),
    )
    latest = F.max(
        F.struct("pulled_at", "pull_id", "txn_count", "charges", "repayments")
    )
    return (
        pull_totals.groupBy(*_CARD_DAY_KEY)
        .agg(latest.alias("newest"))
        .select(*_CARD_DAY_KEY, "newest.*")
    )
