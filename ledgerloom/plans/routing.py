"""Route each account's raw statement rows to the credit or banking folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.text import safe_name
from ledgerloom.operators.balancing import salted_join
from ledgerloom.plans.job import Job
from ledgerloom.sources.csv_files import read_bucketed_csv, write_bucketed_csv
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import stage
from ledgerloom.sources.tables import read_table, read_tables
from ledgerloom.statements.cleaning import ROW_KEY, union_statements
from ledgerloom.statements.files import FILE_COLUMNS
from ledgerloom.statements.institutions import BANKING_FOLDER, CREDIT_FOLDER

_ROUTED_COLUMNS = {
    "safe_name": "string",
    "account_id": "bigint",
    "holder_id": "bigint",
    "institution": "string",
    "statement": "string",
    "pull_id": "bigint",
    "row_no": "bigint",
    "pulled_at": "timestamp",
    **dict.fromkeys(FILE_COLUMNS, "string"),
}


def route_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registered accounts' raw rows as CSV, and return a manifest of the accounts.

    Rows are partitioned into ``folder=credit`` or ``folder=banking`` in the ``accounts`` output,
    bucketed and sorted by account id. Each row includes the sanitized account name. Rows are
    located by id, so accounts with colliding names cannot overwrite each other.
    """
    job = Job(spark, "route-accounts", output_dir)
    folder = F.when(F.col("account_type") == "credit", CREDIT_FOLDER).otherwise(
        BANKING_FOLDER
    )
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id",
        "holder_id",
        folder.alias("folder"),
        safe_name("account_name").alias("safe_name"),
    )
    rows = union_statements(*read_tables(spark, data_dir, "bank_rows", "card_rows"))
    routed_rows = stage(
        salted_join(rows, accounts.drop("holder_id"), ["account_id"]).distinct()
    )
    write_accounts = partial(
        write_bucketed_csv,
        routed_rows,
        key="account_id",
        order=["statement", *ROW_KEY],
        columns=list(_ROUTED_COLUMNS),
        partition_by=["folder"],
    )
    manifest, _ = job.run_together(
        lambda: job.publish_table("manifest", _build_manifest(accounts, routed_rows)),
        lambda: job.publish("accounts", write_accounts),
    )
    return manifest


def read_routed_account(
    spark: SparkSession, output_dir: str, account_id: int
) -> DataFrame:
    """Read one account's rows from the `route_accounts` output, scanning only its bucket."""
    folder = Output(spark, f"{output_dir}/accounts").folder()
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ROUTED_COLUMNS.items()
    )
    return read_bucketed_csv(spark, folder, schema, "account_id", account_id)


def _build_manifest(accounts: DataFrame, routed_rows: DataFrame) -> DataFrame:
    name_key = ["holder_id", "folder", "safe_name"]
    collision_flags = accounts.groupBy(*name_key).agg(
        (F.count("*") > 1).alias("name_clash")
    )
    row_counts = routed_rows.groupBy("account_id").agg(F.count("*").alias("row_count"))
    return (
        salted_join(accounts, collision_flags.filter("name_clash"), name_key, "left")
        .join(row_counts, "account_id", "left")
        .select(*accounts.columns, "name_clash", "row_count")
        .fillna({"name_clash": False, "row_count": 0})
    )
