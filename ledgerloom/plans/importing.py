"""Import of plain statement folders, with reconciliation of every file and record."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.entries import cash_flow_totals, year_and_month
from ledgerloom.functions.money import total
from ledgerloom.ledger.build import daily_ledger, union_typed_entries
from ledgerloom.plans.job import Job
from ledgerloom.plans.ledgers import publish_ledger
from ledgerloom.sources.import_settings import map_files_to_accounts, read_settings
from ledgerloom.sources.scratch import checkpoint, stage
from ledgerloom.sources.tables import read_tables
from ledgerloom.statements import cleaning
from ledgerloom.statements.files import explode_records, split_files
from ledgerloom.statements.institutions import BANKING_FOLDER, CREDIT_FOLDER

_FILE_METADATA_COLUMNS = [
    "pull_id",
    "account_id",
    "holder_id",
    "institution",
    "kind",
    "status",
]
_COUNT_COLUMNS = ["rejected_count", "duplicate_count", "ledger_rows"]
_TOTAL_COLUMNS = ["total_income", "total_spending"]


def import_statement_folders(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily ledger from statement files and return a per-file import summary.

    ``source`` is a JSON file as described in `import_settings`, or a folder with the tables
    ``statement_files`` and ``accounts``. A file's ``status`` is ``unmapped``, ``empty``,
    ``wrong_columns`` or ``loaded``. Skipped files and rejected records are reported with their
    reasons and do not fail the job.
    """
    if str(source).lower().endswith(".json"):
        settings = read_settings(spark, str(source))
        files_df = map_files_to_accounts(spark, settings)
        output_dir = output_dir or settings.output
    else:
        files_df = _join_account_register(
            *read_tables(spark, source, "statement_files", "accounts")
        )
    job = Job(spark, "import-folders", output_dir)
    split_df = stage(
        split_files(files_df, ["kind", "pulled_at"]).withColumn(
            "status", _file_status()
        )
    )
    records_df = stage(
        _with_rejection_reason(
            explode_records(split_df, ["kind", "pulled_at", "status"])
        )
    )
    rejected_df = records_df.filter(F.col("reason").isNotNull())
    accepted_df = records_df.filter(F.col("reason").isNull())
    is_card = F.col("kind") == CREDIT_FOLDER

    bank_df = checkpoint(_deduplicate_bank_records(accepted_df.filter(~is_card)))
    card_df = cleaning.parse_card_amount(accepted_df.filter(is_card))
    entries_df = stage(
        union_typed_entries(bank_df, card_df, carried=["account_id", "pull_id"])
    )
    metric_dfs = [
        rejected_df.groupBy("pull_id").agg(F.count("*").alias("rejected_count")),
        accepted_df.filter(~is_card)
        .groupBy("pull_id")
        .agg(F.count("*").alias("duplicate_count")),
        bank_df.groupBy("pull_id").agg((-F.count("*")).alias("duplicate_count")),
        entries_df.groupBy("pull_id").agg(
            F.count("*").alias("ledger_rows"), *cash_flow_totals()
        ),
    ]

    def write_ledger() -> None:
        publish_ledger(
            job, daily_ledger(entries_df.drop("pull_id")).select("*", *year_and_month())
        )

    not_loaded_df = split_df.filter(F.col("status") != "loaded").select(
        *_FILE_METADATA_COLUMNS, "file"
    )
    summary_df, *_ = job.run_together(
        lambda: job.publish_table(
            "reports/files", _build_import_summary(split_df, metric_dfs)
        ),
        write_ledger,
        lambda: job.report("reports/files_not_loaded", not_loaded_df),
        lambda: job.report("quarantine/rejected_records", rejected_df),
    )
    return summary_df


def _join_account_register(files_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Enrich each file with its holder, institution and kind from the account register."""
    kind = F.when(F.col("account_type") == "credit", CREDIT_FOLDER).otherwise(
        BANKING_FOLDER
    )
    register_df = accounts_df.select(
        "account_id", "holder_id", "institution", kind.alias("kind")
    )
    return files_df.drop("holder_id", "institution").join(
        register_df, "account_id", "left"
    )


def _file_status() -> Column:
    has_column = partial(F.array_contains, "header")
    is_card = F.col("kind") == CREDIT_FOLDER
    has_money_column = F.when(is_card, has_column("Amount")).otherwise(
        has_column("Withdrawals") | has_column("Deposits")
    )
    return (
        F.when(F.col("kind").isNull(), "unmapped")
        .when(F.size("header") == 0, "empty")
        .when(~(has_column("Date") & has_money_column), "wrong_columns")
        .otherwise("loaded")
    )


def _with_rejection_reason(records_df: DataFrame) -> DataFrame:
    """Add ``txn_date`` and the rejection ``reason``, which is null for accepted records."""
    reason = (
        F.when(F.col("status") != "loaded", F.col("status"))
        .when(F.col("corrupt"), "corrupt")
        .when(F.col("txn_date").isNull(), "date")
    )
    return records_df.withColumn("txn_date", cleaning.txn_date()).withColumn(
        "reason", reason
    )


def _deduplicate_bank_records(bank_df: DataFrame) -> DataFrame:
    """Deduplicate bank transactions, keeping the pull and account of the earliest occurrence."""
    first_seen = F.min(F.struct("pulled_at", "pull_id", "account_id")).alias("first")
    txn_groups = cleaning.parse_bank_values(bank_df).groupBy(
        *cleaning.BANK_TRANSACTION_KEY
    )
    return txn_groups.agg(first_seen).select(*cleaning.BANK_TRANSACTION_KEY, "first.*")


def _build_import_summary(
    split_df: DataFrame, metric_dfs: list[DataFrame]
) -> DataFrame:
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS] + [
        total(name).alias(name) for name in _TOTAL_COLUMNS
    ]
    files_df = split_df.select(
        *_FILE_METADATA_COLUMNS, F.size("records").cast("bigint").alias("record_count")
    )
    summary_df = files_df.join(
        combined_df.groupBy("pull_id").agg(*sums), "pull_id", "left"
    )
    return summary_df.fillna(0, _COUNT_COLUMNS + _TOTAL_COLUMNS)
