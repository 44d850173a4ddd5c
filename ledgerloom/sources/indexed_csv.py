"""CSV files shared by many owners, with a separate index instead of id columns.

::

    records/part=0/part-....csv   records sorted by id, with exactly the requested header
    records/part=1/part-....csv
    index/                        Parquet: the ids, part, first_record and record_count of each run

A run is a sequence of consecutive records with the same ids. The file count scales with the number
of rows rather than owners, and the layout is the same at any size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerloom.concurrency import run_together
from ledgerloom.functions.csv_text import split_records
from ledgerloom.operators.ordered import range_sort_and_checkpoint
from ledgerloom.sources import filesystem
from ledgerloom.sources.csv_files import write_csv

# Fetching one owner reads a whole file, so files are kept small.
RECORDS_PER_PART = 100_000

_INDEX = "index"
_PARTS_PER_RANGE = 100_000


def write_indexed_csv(
    rows: DataFrame,
    folder: str,
    ids: Sequence[str],
    order: str,
    columns: Sequence[Column],
    aggregate: Callable[..., DataFrame] = GroupedData.agg,
) -> None:
    """Write ``columns`` as CSV sorted by ``ids`` and ``order``, and index each run of equal ids.

    ``aggregate`` replaces ``agg`` on the grouped runs and can add columns to the index.
    """
    part_in_range = F.floor(F.col("place") / RECORDS_PER_PART)
    partitioned_rows = range_sort_and_checkpoint(rows, [*ids, order]).withColumns(
        {
            "part": F.col("stretch").cast("bigint") * _PARTS_PER_RANGE + part_in_range,
            "record": F.col("place") % RECORDS_PER_PART,
        }
    )
    records = partitioned_rows.sortWithinPartitions("part", "record").select(
        "part", *columns
    )
    index_aggs = F.min("record").alias("first_record"), F.count("*").alias(
        "record_count"
    )
    index = aggregate(partitioned_rows.groupBy(*ids, "part"), *index_aggs)
    run_together(
        rows.sparkSession,
        lambda: write_csv(records, f"{folder}/records", ["part"]),
        lambda: index.write.parquet(f"{folder}/{_INDEX}"),
    )


def is_indexed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a `write_indexed_csv` index."""
    return filesystem.exists(spark, f"{folder}/{_INDEX}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per run, or one per file for runs that span multiple files."""
    return spark.read.parquet(f"{folder}/{_INDEX}")


def read_runs(index: DataFrame, folder: str) -> DataFrame:
    """Return each index row with its ``file`` path, ``header`` line and raw ``records``.

    Only the files referenced by ``index`` are read.
    """
    part_ids = [row.part for row in index.select("part").distinct().collect()]
    part_paths = [f"{folder}/records/part={part_id}" for part_id in part_ids]
    reader = index.sparkSession.read.schema("value string").option("wholetext", True)
    file_path = F.col("_metadata.file_path")
    raw_files = reader.format("text").load(part_paths)
    files = raw_files.select(
        F.regexp_extract(file_path, r"/part=([0-9]+)/[^/]+\z", 1)
        .cast("bigint")
        .alias("part"),
        file_path.alias("file"),
        split_records("value").alias("lines"),
    )

    def with_records(run: Column) -> Column:
        offset, count = (
            run[name].cast("int") for name in ("first_record", "record_count")
        )
        return run.withField("records", F.slice("lines", offset + 2, count))

    runs = index.groupBy("part").agg(
        F.collect_list(F.struct(*index.columns)).alias("runs")
    )
    runs_with_records = files.join(runs, "part").select(
        "file",
        F.get("lines", 0).alias("header"),
        F.transform("runs", with_records).alias("runs"),
    )
    return runs_with_records.select("file", "header", F.inline_outer("runs"))
