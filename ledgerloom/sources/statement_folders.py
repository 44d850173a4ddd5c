"""Read folders of statement files into DataFrames shaped like the ``statement_files`` table."""

import re
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.indexed_csv import is_indexed, read_index, read_runs
from ledgerloom.sources.outputs import VERSION_NAME, Output
from ledgerloom.sources.tables import BYTES_PER_BATCH, file_stream_reader
from ledgerloom.statements.institutions import BANKING_FOLDER, CARD, CREDIT_FOLDER

_WHOLE_FILE_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.[cC][sS][vV]",
}
_VERSION_DIR_PATTERN = re.compile(rf"(.*)/({VERSION_NAME.pattern})/")
_JOB_OUTPUT_PATTERN = re.compile(
    rf"{_VERSION_DIR_PATTERN.pattern}(?:.*/)?part-[0-9]+-[^/]+"
)


def read_statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, returning one row per ``.csv`` file and per exported pull.

    IDs are parsed from the path, e.g.
    ``institution=card/holder_id=7/account_id=70/pull_id=700.csv``. For any other file name, the
    pull ID is a hash of the path. A file with no institution is treated as a card statement if it
    is under a ``credit`` folder, and as a bank statement otherwise. Holder and account IDs missing
    from the path are null. Spark skips zero-byte files.

    Only the current version of a versioned output is read, unless ``folder`` is itself a version.
    """
    text_df = spark.read.format("text").options(**_WHOLE_FILE_OPTIONS).load(str(folder))
    files_df = _as_statement_files(text_df)
    export_dfs = []
    version_match = _VERSION_DIR_PATTERN.match(f"{folder}/")
    output_matches = map(_JOB_OUTPUT_PATTERN.fullmatch, text_df.inputFiles())
    versions = {match.groups() for match in output_matches if match}
    for output_dir, name in sorted(versions):
        version_dir = unquote(f"{output_dir}/{name}")
        current = Output(spark, unquote(output_dir)).current()
        should_read = (version_match and version_match[2] == name) or (
            current and current.folder == version_dir
        )
        if should_read and not is_indexed(spark, version_dir):
            continue
        pattern = re.escape(f"{output_dir}/{name}/".split(":", 1)[1].lstrip("/"))
        files_df = files_df.filter(~F.col("file").rlike(f":/+{pattern}"))
        if should_read:
            export_dfs.append(_read_exported_files(spark, version_dir))
    return reduce(DataFrame.unionByName, export_dfs, files_df)


def stream_statement_folder(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream plain CSV files as they arrive, with the same schema as `read_statement_folder`."""
    reader = file_stream_reader(spark, bytes_per_batch).format("text")
    return _as_statement_files(reader.options(**_WHOLE_FILE_OPTIONS).load(str(folder)))


def empty_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files, which Spark lists but `read_statement_folder` omits."""
    non_empty_df = (
        spark.read.format("binaryFile").options(**_WHOLE_FILE_OPTIONS).load(str(folder))
    )
    listed_df = spark.createDataFrame(
        pa.table({"path": pa.array(non_empty_df.inputFiles(), pa.string())})
    )

    def normalize_paths(df: DataFrame, path_col: str) -> DataFrame:
        return df.select(F.regexp_replace(path_col, ":///", ":/").alias("path"))

    empty_df = normalize_paths(listed_df, "path").subtract(
        normalize_paths(non_empty_df, "_metadata.file_path")
    )
    metadata = F.struct(
        F.col("path").alias("file_path"),
        F.lit(None).cast("timestamp").alias("file_modification_time"),
    )
    return _as_statement_files(
        empty_df.select(F.lit("").alias("value"), metadata.alias("_metadata"))
    )


def infer_kind_from_folder(path: Column) -> Column:
    """Return the nearest ancestor folder named ``credit`` or ``banking``, or an empty string."""
    return F.lower(
        F.regexp_extract(path, f"(?i).*/({CREDIT_FOLDER}|{BANKING_FOLDER})/", 1)
    )


def _as_statement_files(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")

    def extract_id(pattern: str) -> Column:
        return F.regexp_extract(path, pattern, 1).try_cast("bigint")

    institution = F.regexp_extract(path, "/institution=([^/]+)/", 1)
    is_card = (institution == "") & (infer_kind_from_folder(path) == CREDIT_FOLDER)
    return text_df.select(
        F.coalesce(
            extract_id(r"/pull_id=([0-9]+)\.(?i:csv)\z"), F.xxhash64(path)
        ).alias("pull_id"),
        extract_id("/holder_id=(-?[0-9]+)/").alias("holder_id"),
        extract_id("/account_id=(-?[0-9]+)/").alias("account_id"),
        F.when(is_card, CARD).otherwise(institution).alias("institution"),
        F.col("_metadata.file_modification_time").alias("pulled_at"),
        F.col("value").alias("csv_text"),
        path.alias("file"),
    )


def _read_exported_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each run of exported records as a file. A run that continues a pull gets a new pull ID."""
    continuation_id = F.when(
        F.col("first_row_no") > 0, F.xxhash64("pull_id", "first_row_no")
    )
    return read_runs(read_index(spark, export_dir), export_dir).select(
        F.coalesce(continuation_id, "pull_id").alias("pull_id"),
        "holder_id",
        "account_id",
        "institution",
        F.lit(None).cast("timestamp").alias("pulled_at"),
        F.concat_ws("\n", "header", "records").alias("csv_text"),
        "file",
    )
