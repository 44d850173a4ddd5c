"""Jobs that build a daily ledger from statements and publish it as CSV."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.entries import signed_amount, year_and_month
from ledgerloom.ledger.build import ENTRY_COLUMNS, daily_ledger, union_entries
from ledgerloom.ledger.checks import count_rows_by_type
from ledgerloom.ledger.stored import ENTRY_ID_COLUMNS, LEDGER_CSV, read_ledger
from ledgerloom.operators.balancing import spread
from ledgerloom.operators.ordered import add_global_row_number
from ledgerloom.plans.job import Job
from ledgerloom.plans.loading import read_statement_files, report_file_problems
from ledgerloom.sources.csv_files import read_csv, write_csv
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.tables import read_tables
from ledgerloom.statements.cleaning import unreadable_rows
from ledgerloom.statements.files import split_bank_and_card_rows, parse_file_records
from ledgerloom.statements.spellings import normalize_dates

UNREADABLE_ROWS = "quarantine/unreadable_rows"


def build_daily_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rescue_dates: bool = False,
) -> DataFrame:
    """Merge each holder's bank and card files into one cleaned ledger with a row for every day.

    Writes the ledger as CSV, and reports corrupt records, missing columns and unparseable values.
    With ``rescue_dates``, date formats other than ``Jul 2, 2023`` are parsed instead of reported.
    """
    job = Job(spark, "daily-ledger", output_dir)
    records_df = parse_file_records(read_statement_files(spark, input_dir))
    records_df = stage(normalize_dates(records_df) if rescue_dates else records_df)
    bank_df, card_df = split_bank_and_card_rows(records_df)

    def write_ledger() -> DataFrame:
        ledger_df = daily_ledger(stage(union_entries(bank_df, card_df)))
        ledger_df = ledger_df.select("*", *year_and_month())
        publish_ledger(job, ledger_df)
        return ledger_df.drop("account_id")

    ledger_df, *_ = job.run_together(
        write_ledger,
        lambda: report_file_problems(job, records_df),
        lambda: job.report(UNREADABLE_ROWS, unreadable_rows(bank_df, card_df)),
    )
    return ledger_df


def build_signed_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge loaded bank and card rows into a daily ledger with signed amounts.

    Writes the ledger as CSV, and reports unparseable values and the ledger's transaction types.
    """
    job = Job(spark, "signed-ledger", output_dir)
    bank_df, card_df = read_tables(spark, data_dir, "bank_rows", "card_rows")
    entries_df, _ = job.run_together(
        lambda: stage(union_entries(bank_df, card_df.distinct())),
        lambda: job.report(UNREADABLE_ROWS, unreadable_rows(bank_df, card_df)),
    )
    ledger_df = daily_ledger(entries_df).withColumn("processed_amount", signed_amount())
    job.run_together(
        lambda: publish_ledger(job, ledger_df),
        lambda: job.publish_table(
            "reports/transaction_types", count_rows_by_type(ledger_df)
        ),
    )
    return ledger_df.drop("account_id")


def ledger_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored ledger as CSV, read it back unchanged, and add signed amounts."""
    job = Job(spark, "ledger-handoff", output_dir)
    ledger_df = read_ledger(spark, data_dir)
    folder = job.publish("handoff", lambda path: write_csv(spread(ledger_df), path))
    return read_csv(spark, folder, ledger_df.schema).withColumn(
        "processed_amount", signed_amount()
    )


def publish_ledger(job: Job, ledger_df: DataFrame) -> None:
    """Write a job's ledger as CSV, sorted by holder, date and then the remaining columns.

    The last columns are ``account_id`` and ``entry_id``, the row number in that sort order.
    """

    def write(folder: str) -> None:
        numbered_df, _ = add_global_row_number(
            ledger_df, [*ENTRY_COLUMNS, "account_id"], "entry_id"
        )
        write_csv(
            numbered_df.select(
                *numbered_df.drop(*ENTRY_ID_COLUMNS).columns, *ENTRY_ID_COLUMNS
            ),
            folder,
        )

    job.publish(LEDGER_CSV, write)
