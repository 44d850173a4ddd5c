"""Parallel WARC reader that validates the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each
task reports every candidate in its split along with the next record's offset. Valid records are
those reachable from offset 0. Pointer jumping finds them in a logarithmic number of steps, using
arrays within each split and joins across splits. Payloads are never shuffled.
"""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.task_files import locate
from ledgerloom.llm.warc_format import GzipArchive, PlainArchive
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics

UNREADABLE = "unreadable"

_SPLITS_PER_TASK = 16
_OFFSETS = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "split": pa.int64(),
        "end": pa.int64(),
        "offsets": _OFFSETS,
        "successors": _OFFSETS,
        "exits": _OFFSETS,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 * 1024**2
) -> DataFrame:
    """Read WARC archives from a directory or glob pattern, returning one row per record.

    Files ending in ``.gz`` must have one gzip member per record. The columns are ``path``,
    ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, and the full
    ``payload`` without its HTTP header. Records may span multiple splits. A corrupt or truncated
    file ends with a row of type `UNREADABLE` at the offset where the record chain breaks. Empty
    files and directories produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    files = files.withColumn("splits", F.ceil(F.col("length") / split_bytes))
    files, metrics = checkpoint_with_metrics(
        files, total=F.sum("splits"), most=F.max("splits")
    )
    num_splits = metrics["total"] or 1
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_splits, parallelism), math.ceil(num_splits / _SPLITS_PER_TASK)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (_scan_split(split, split_bytes) for split in batch.to_pylist())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _read_split(*batch.slice(row_index, 1).to_pylist())

    splits = files.withColumn(
        "split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1))
    )
    scanned_splits = checkpoint(
        splits.repartition(num_partitions).mapInArrow(
            scan_partition, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entry_offsets = (
        _find_split_entry_offsets(files, scanned_splits, metrics["most"] or 1)
        .groupBy("path", F.floor(F.col("offset") / split_bytes).alias("split"))
        .agg(F.min("offset").alias("entry"))
    )
    reachable_splits = scanned_splits.drop("exits").join(
        entry_offsets, ["path", "split"]
    )
    return reachable_splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_split_entry_offsets(
    files: DataFrame, scanned_splits: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return the ``path`` and ``offset`` where each file's record chain enters each split."""
    reachable = files.select("path", F.lit(0).cast("bigint").alias("offset"))
    links = scanned_splits.select("path", F.inline(F.arrays_zip("offsets", "exits")))
    links = links.toDF("path", "offset", "target")

    def select_targets(df: DataFrame) -> DataFrame:
        return df.select("path", F.col("target").alias("offset"))

    # Prune candidates that are neither a file start nor a jump target: no jump chain visits them.
    jumps = links.join(
        reachable.union(select_targets(links)).distinct(),
        ["path", "offset"],
        "left_semi",
    )
    for _ in range((max_chain_length - 1).bit_length()):
        jumps = checkpoint(jumps)
        reachable = checkpoint(
            reachable.union(select_targets(reachable.join(jumps, ["path", "offset"])))
        )
        first_hop = jumps.toDF("path", "offset", "via")
        second_hop = jumps.toDF("path", "via", "target")
        jumps = first_hop.join(second_hop, ["path", "via"]).drop("via")
    return reachable


@contextmanager
def _open(split: dict) -> Iterator[PlainArchive]:
    fs, path = locate(split["path"])
    archive_cls = GzipArchive if path.endswith(".gz") else PlainArchive
    with io.BufferedReader(fs.open_input_file(path), 1024**2) as file:
        yield archive_cls(file, split["length"])


def _scan_split(split: dict, split_bytes: int) -> pa.RecordBatch:
    """Find a split's candidate records and the offset where each one's chain exits or breaks."""
    start = split["split"] * split_bytes
    end = min(start + split_bytes, split["length"])
    with _open(split) as archive:
        candidates = list(archive.candidates(start, end))
    offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(pointers).bit_length()):
        pointers = pointers[pointers]
    links = {
        "offsets": offsets,
        "successors": successors,
        "exits": successors[pointers],
    }
    return pa.RecordBatch.from_pylist(
        [{**split, "end": end, **links}], _CANDIDATE_SCHEMA
    )


def _read_split(split: dict) -> pa.RecordBatch:
    """Read the records in a split that are reachable from its entry offset."""
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    pointers = _successor_indices(offsets, successors)
    is_reachable = offsets == split["entry"]
    for _ in range(len(pointers).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]

    rows = []
    with _open(split) as archive:
        for offset in offsets[is_reachable].tolist():
            record = archive.record_at(offset)
            metadata = {"offset": offset, "record_type": record.fields.get("warc-type")}
            rows.append(
                {**metadata, "fields": record.fields, "payload": record.payload}
            )
    chain_end = int(successors[is_reachable].max(initial=split["entry"]))
    if chain_end < split["end"]:
        rows.append({"offset": chain_end, "record_type": UNREADABLE})
    return pa.RecordBatch.from_pylist(
        [{"path": split["path"], **row} for row in rows], _RECORD_SCHEMA
    )


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if it has none in the split."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))
