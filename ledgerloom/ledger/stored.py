"""Storage locations and readers for persisted ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.ledger.build import ENTRY_SCHEMA
from ledgerloom.sources.csv_files import read_csv, read_header
from ledgerloom.sources.incremental import IncrementalTable, by_month, read_current
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.tables import (
    SCHEMAS,
    has_table,
    read_with_inferred_schema,
    read_table,
)

# Output name under which jobs publish a ledger as CSV.
LEDGER_CSV = "ledger"
# Columns persisted for downstream analyses, in addition to those the job returns.
ENTRY_ID_COLUMNS = ("account_id", "entry_id")


def get_ledger_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the incremental table that the monthly refresh maintains in its output folder.

    Its files are sorted by ``txn_type``, since most analyses filter on that column.
    """
    schema = f"{ENTRY_SCHEMA}, origin string, account_id bigint, entry_id bigint"
    key_columns = ["holder_id", "txn_date"]
    return IncrementalTable(
        spark,
        f"{folder}/ledger_table",
        schema,
        by_month("txn_date"),
        key_columns,
        sort_by=["txn_type"],
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``ledger_history`` table, falling back to a job's ledger output in the folder.

    A job output missing any of the table's columns is rejected, since reading them as null would
    silently change analysis results.
    """
    if has_table(spark, folder, "ledger_history"):
        return read_table(spark, folder, "ledger_history")
    return read_ledger_output(spark, folder)


def read_complete_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_ledger`, but also reject a ``ledger_history`` table with missing columns."""
    if has_table(spark, folder, "ledger_history"):
        _require_columns(
            read_with_inferred_schema(spark, folder, "ledger_history"), folder
        )
    return read_ledger(spark, folder)


def read_ledger_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's ledger output from the folder, selecting the ``ledger_history`` columns."""
    schema = StructType.fromDDL(SCHEMAS["ledger_history"])
    table = get_ledger_table(spark, folder)
    csv_version = Output(spark, f"{folder}/{LEDGER_CSV}").current()
    if version := table.output.current():
        ledger = (
            read_current(spark, table.output.path) if version.parts else table.read()
        )
    elif csv_version:
        header = read_header(spark, csv_version.folder) or schema.names
        column_types = {field.name: field.dataType for field in schema}
        fields = [
            StructField(name, column_types.get(name, StringType())) for name in header
        ]
        ledger = read_csv(spark, csv_version.folder, StructType(fields))
    else:
        raise FileNotFoundError(
            f"{folder} has neither ledger_history.parquet nor a job's ledger"
        )
    _require_columns(ledger, folder)
    return ledger.select(*schema.names)


def _require_columns(ledger: DataFrame, folder: str) -> None:
    """Raise a ValueError listing any ``ledger_history`` columns missing from a stored ledger."""
    required_columns = StructType.fromDDL(SCHEMAS["ledger_history"]).names
    if missing_columns := [
        name for name in required_columns if name not in ledger.columns
    ]:
        raise ValueError(
            f"the ledger in {folder} lacks the columns {', '.join(missing_columns)}"
        )
