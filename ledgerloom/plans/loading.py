"""Jobs that load statement files and quarantine invalid statement rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.job import Job
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.statement_folders import read_statement_folder
from ledgerloom.sources.tables import has_table, read_table, read_tables
from ledgerloom.statements import files
from ledgerloom.statements.cleaning import ROW_KEY, union_statements, with_first_error


def read_statement_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the statement files in a folder, returning one row per file.

    The folder may contain the table ``statement_files``, the output of the export jobs, or CSV
    files in the layout described by `read_statement_folder`.
    """
    if has_table(spark, input_dir, "statement_files"):
        return read_table(spark, input_dir, "statement_files")
    return read_statement_folder(spark, input_dir)


def report_file_problems(job: Job, records_df: DataFrame) -> None:
    """Quarantine corrupt records and report files with missing money columns."""
    job.run_together(
        lambda: job.report(
            "quarantine/corrupt_records", files.corrupt_records(records_df)
        ),
        lambda: job.report(
            "reports/absent_money_columns",
            files.files_missing_money_columns(records_df),
        ),
    )


def load_statement_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all statement file records as strings, flagging and quarantining the corrupt ones."""
    job = Job(spark, "load-files", output_dir)
    records_df = stage(files.parse_file_records(read_statement_files(spark, input_dir)))
    report_file_problems(job, records_df)
    return records_df.select(*files.RECORD_IDS, *files.FILE_COLUMNS, "corrupt")


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine statement rows with an unparseable date or amount, and return them with reasons.

    A single pass writes every distinct row, with all its columns, to the ``verdict=accepted`` or
    ``verdict=quarantined`` partition of the ``checked_rows`` output.
    """
    job = Job(spark, "quarantine", output_dir)
    statements_df = union_statements(
        *read_tables(spark, data_dir, "bank_rows", "card_rows")
    ).distinct()
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = with_first_error(statements_df).withColumn("verdict", verdict)
    folder = job.publish(
        "checked_rows", validated_df.write.partitionBy("verdict").parquet
    )
    published_df = spark.read.schema(validated_df.schema).parquet(folder)
    return published_df.filter(F.col("verdict") == "quarantined").select(
        "statement", *ROW_KEY, "account_id", "reason", "column_name", "bad_text"
    )
