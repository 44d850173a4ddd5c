"""Pass text to Python UDFs in size-limited batches to bound worker memory."""

from collections.abc import Callable, Iterator, Sized
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectorised steps use tens of bytes per byte of text. A text over this limit gets its own batch.
BATCH_BYTES = 1024**2

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Prepare a scan for an expensive Python UDF.

    Sets the session's Arrow batch size to `BATCH_BYTES`. A scan of a few small files is
    repartitioned across all cores; larger scans are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit(""))).alias(
        column_name
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised, non-null ``text``, then apply `prepare_for_python_udf`."""
    return prepare_for_python_udf(
        documents.select(F.col("doc_id").cast("bigint"), sanitize_text())
    )


def coalesce_batches(
    batches: Iterator[Batch], target_bytes: int
) -> Iterator[list[Batch]]:
    """Yield groups of consecutive batches of at least ``target_bytes``; the last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def batch_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    target_bytes: int = 0,
) -> Callable[[Column | str], Column]:
    """Build a one-column UDF, initialised once per task, over batches coalesced to ``target_bytes``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            func_factory(),
            map(pa.concat_arrays, coalesce_batches(batches, target_bytes)),
        )

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


class WordCache(dict):
    """Memoises a function's results for short words, evicting all entries when full."""

    MAX_WORDS = 300_000
    MAX_LENGTH = 32

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: Sized) -> Any:
        value = self._compute(word)
        if len(word) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = value
        return value
