"""Run streaming queries until all available data is processed (``availableNow`` trigger)."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.session import changed_settings
from ledgerloom.sources.incremental import IncrementalTable
from ledgerloom.sources.scratch import new_scratch_path

# Sufficient for aggregations whose key cardinality does not grow with the number of holders.
STATE_STORE_PARTITIONS = 2

# A query copies the session config at startup, so concurrent overrides must be serialized.
_QUERY_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming job whose tables and checkpoint are stored together in one directory."""

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None) -> None:
        self.spark = spark
        self.folder = (
            f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
        )

    def table(
        self, name: str, schema: str, period: Column, *bucket_by: str
    ) -> IncrementalTable:
        """Return the named incremental table in the job's directory."""
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", schema, period, bucket_by
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Call ``handler`` with each available micro-batch and a label for idempotent writes.

        On restart, Spark replays the unfinished batch with the same rows and batch ID. A table that
        already committed the batch recognises the label, so every row is applied exactly once.
        """
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
        )
        _await_termination(self._start(writer))

    def keep_current(
        self,
        table: IncrementalTable,
        aggregates: DataFrame,
        keys: Sequence[str],
        num_partitions: int,
    ) -> DataFrame:
        """Upsert a streaming aggregation's updated rows into ``table`` and return its contents.

        A replayed batch is rewritten rather than skipped: upserts are idempotent, and Spark commits
        an aggregation's state only when the batch is consumed.

        ``num_partitions`` sets the state store partition count, which is fixed by the first run.
        Each partition writes files in every batch, so the session's shuffle partition count, tuned
        for large shuffles, is too high.
        """
        writer = aggregates.writeStream.outputMode("update")
        with _QUERY_START_LOCK, changed_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = self._start(
                writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, keys))
            )
        _await_termination(query)
        return table.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(availableNow=True).start()


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
