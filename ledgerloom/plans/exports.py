"""Jobs that export saved pages as CSV statements.

Exports are written to ``<output_dir>/<banking or credit>/institution=<name>/<version>/``. The CSV
files contain only the statement's columns, regardless of the number of accounts. A sidecar index
maps each pull to its file and records, with its holder, account and date label; see `indexed_csv`.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.csv_text import split_fields
from ledgerloom.functions.text import format_date_range, empty_to_null
from ledgerloom.plans.job import Job
from ledgerloom.sources.indexed_csv import read_index, read_runs, write_indexed_csv
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.tables import read_table
from ledgerloom.statements.cleaning import txn_date
from ledgerloom.statements.institutions import BANK_A, BANK_B, CARD
from ledgerloom.statements.layouts import LAYOUTS, Layout
from ledgerloom.statements.pages import parse_pages, skipped_rows, statement_rows

_PULL_KEY = ["institution", "holder_id", "account_id", "pull_id"]


def export_bank_a_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions on the saved pages of ``bank_a``, with amounts parsed as numbers."""
    return export_statements(spark, data_dir, output_dir, BANK_A)


def export_bank_b_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions on the saved pages of ``bank_b``, with all values as displayed."""
    return export_statements(spark, data_dir, output_dir, BANK_B)


def export_card_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the numbered pages of each card pull into one statement and export it."""
    return export_statements(spark, data_dir, output_dir, CARD)


def export_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None, institution: str
) -> DataFrame:
    """Export and return one institution's rows for all accounts, and report the skipped rows."""
    job = Job(spark, f"export-{institution}", output_dir)
    layout = LAYOUTS[institution]
    parsed_df = stage(
        parse_pages(read_table(spark, data_dir, "statement_pages"), [layout])
    )

    def export_rows() -> DataFrame:
        rows = stage(statement_rows(parsed_df, layout))
        publish_statements(job, rows, layout)
        return rows.drop("institution")

    exported_df, _ = job.run_together(
        export_rows,
        lambda: job.report(
            f"quarantine/skipped_{institution}_rows", skipped_rows(parsed_df)
        ),
    )
    return exported_df


def publish_statements(job: Job, rows: DataFrame, layout: Layout) -> None:
    """Write statement rows as CSV with the layout's header, preserving row order in each pull."""
    header = [F.col(name).alias(title) for name, title in layout.columns.items()]

    def write(folder: str) -> None:
        write_indexed_csv(rows, folder, _PULL_KEY, "row_no", header, _label_runs)

    job.publish(_export_name(layout), write)


def read_exported_account(
    spark: SparkSession,
    output_dir: str,
    institution: str,
    account_id: int,
    pull_id: int | None = None,
) -> DataFrame:
    """Read the exported rows of an account, or one of its pulls, as strings (null where empty).

    The result includes ``pull_id``, ``row_no`` and the pull's ``label``: the dates of its first and
    last row.
    """
    layout = LAYOUTS[institution]
    export_dir = Output(spark, f"{output_dir}/{_export_name(layout)}").folder()
    index_df = read_index(spark, export_dir).filter(F.col("account_id") == account_id)
    if pull_id is not None:
        index_df = index_df.filter(F.col("pull_id") == pull_id)
    exploded_records = F.posexplode("records").alias("place", "record")
    records_df = read_runs(index_df, export_dir).select("*", exploded_records)
    titles = enumerate(layout.columns.values())
    return records_df.withColumn("fields", split_fields("record")).select(
        "pull_id",
        (F.col("first_row_no") + F.col("place")).alias("row_no"),
        "label",
        *[
            empty_to_null(F.get("fields", index)).alias(title)
            for index, title in titles
        ],
    )


def _export_name(layout: Layout) -> str:
    return f"{layout.folder}/institution={layout.institution}"


def _label_runs(runs: GroupedData, *extent: Column) -> DataFrame:
    """Aggregate each run, adding its ``first_row_no`` and the date ``label`` of its whole pull."""
    summary_df = runs.agg(
        *extent,
        F.min("row_no").alias("first_row_no"),
        F.min_by(txn_date(), "row_no").alias("first_date"),
        F.max_by(txn_date(), "row_no").alias("last_date"),
    )
    pull_window = Window.partitionBy("pull_id")
    date_cols = {
        "first_date": F.min_by("first_date", "first_row_no").over(pull_window),
        "last_date": F.max_by("last_date", "first_row_no").over(pull_window),
    }
    label = format_date_range(*date_cols, unknown="undated")
    return summary_df.withColumns(date_cols).withColumn("label", label).drop(*date_cols)
