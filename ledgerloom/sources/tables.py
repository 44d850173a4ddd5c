"""Schemas and batch and streaming readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.sources import filesystem

# Large enough to keep a cluster busy, small enough to limit reprocessing after a restart.
BYTES_PER_BATCH = 256 * 1024**3

_PULL_SCHEMA = (
    "holder_id bigint, account_id bigint, institution string, pulled_at timestamp"
)

SCHEMAS = {
    "accounts": (
        "account_id bigint, holder_id bigint, institution string, account_name string,"
        " account_type string, credit_limit decimal(18,2)"
    ),
    "overview_pages": (
        "page_id bigint, holder_id bigint, institution string, pulled_at timestamp, html string"
    ),
    "statement_pages": f"pull_id bigint, page_no int, {_PULL_SCHEMA}, html string",
    "statement_files": f"pull_id bigint, {_PULL_SCHEMA}, csv_text string",
    "bank_rows": (
        f"pull_id bigint, row_no bigint, {_PULL_SCHEMA}, date_text string, description string,"
        " withdrawals string, deposits string, balance string"
    ),
    "card_rows": (
        f"pull_id bigint, row_no bigint, {_PULL_SCHEMA}, date_text string, category string,"
        " merchant string, amount string"
    ),
    "ledger_history": (
        "entry_id bigint, holder_id bigint, account_id bigint, txn_date date, description string,"
        " amount decimal(18,2), txn_type string, category string"
    ),
    "budgets": (
        "budget_id bigint, holder_id bigint, category string, budget_month date,"
        " amount decimal(18,2), set_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return filesystem.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that report missing columns."""
    return spark.read.parquet(table_path(data_dir, name))


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint a table's file metadata to detect added, changed or removed files. Reads no rows."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    files_df = reader.load(table_path(data_dir, name))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, processing each file once, oldest first."""
    # A streaming source must be a directory or a glob; the braces turn a single file into a glob.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        file_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )


def file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that ingests every new file in size-limited micro-batches."""
    # By default Spark ignores a new file whose timestamp is a week older than the newest seen.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
