"""Lossless CSV readers and writers."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sources import filesystem

# Limit file size because multiline CSV files cannot be split across read tasks.
ROWS_PER_FILE = 500_000
MAX_BUCKETS = 4096

_BUCKET_COUNT_FILE = "_BUCKETS"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header. Null is an empty field and the empty string is ``""``."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.partitionBy(*partition_by).csv(folder)


def write_sorted_csv(
    rows: DataFrame,
    folder: str,
    order: Sequence[str],
    columns: Sequence[Column | str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV so that each partition folder is sorted when its files are read in name order.

    Rows are range-partitioned on the full sort key, so a folder usually has one file while a large
    one is still written in parallel. Range sampling scans ``rows`` an extra time, so stage
    expensive inputs first.
    """
    columns = columns or rows.columns
    # Use the input partition id as a tiebreaker so that identical rows can be spread across tasks.
    sort_keys = [*partition_by, *order, "input_partition"]
    rows = rows.withColumn("input_partition", F.spark_partition_id())
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_csv(sorted_rows.select(*partition_by, *columns), folder, partition_by)


def read_csv(
    spark: SparkSession,
    folders: str | list[str],
    schema: StructType | str,
    base_folder: str | None = None,
) -> DataFrame:
    """Read `write_csv` output losslessly, failing on malformed records.

    Pass ``base_folder`` to include partition columns when reading a subset of partition folders.
    """
    # Spark reads fields equal to nullValue as null, which by default includes quoted empty strings.
    # A sentinel that appears in no file ensures that only unquoted empty fields become null.
    options = {"multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    if base_folder:
        options["basePath"] = base_folder
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folders)


def read_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names of a `write_csv` output."""
    return spark.read.options(**_CSV_OPTIONS).csv(folder).columns


def write_bucketed_csv(
    rows: DataFrame,
    folder: str,
    key: str,
    order: Sequence[str],
    columns: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV hash-bucketed by an integer key, allowing lookups without a full scan.

    The number of ``bucket=<n>`` folders scales with the row count. ``columns`` must include the key.
    """
    num_buckets = min(max(math.ceil(rows.count() / ROWS_PER_FILE), 1), MAX_BUCKETS)
    bucketed = rows.withColumn("bucket", _bucket(F.col(key), num_buckets))
    write_sorted_csv(
        bucketed, folder, [key, *order], columns, [*partition_by, "bucket"]
    )
    filesystem.create_text(
        rows.sparkSession, f"{folder}/{_BUCKET_COUNT_FILE}", str(num_buckets)
    )


def read_bucketed_csv(
    spark: SparkSession, folder: str, schema: str, key: str, value: int
) -> DataFrame:
    """Read the rows for one key value from a `write_bucketed_csv` output."""
    num_buckets = int(filesystem.read_text(spark, f"{folder}/{_BUCKET_COUNT_FILE}"))
    rows = read_csv(spark, folder, f"{schema}, bucket int")
    in_bucket = F.col("bucket") == _bucket(F.lit(value), num_buckets)
    return rows.filter(in_bucket & (F.col(key) == value)).drop("bucket")


def _bucket(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(num_buckets))
