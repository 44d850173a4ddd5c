"""Join a corpus to a lookup table that is usually, but not always, small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import sanitize_text
from ledgerloom.sources.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024**2


def checkpoint_and_broadcast_if_small(
    lookup: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits `MAX_BROADCAST_BYTES`.

    Row size is estimated as 8 bytes per column, 16 of overhead and ``extra_bytes`` for
    variable-length data. Larger tables are shuffled. The checkpoint separates the join from any
    upstream aggregation, which lets adaptive query execution split skewed partitions.
    """
    row_bytes = F.lit(8 * (len(lookup.columns) + 2)) + extra_bytes
    checkpointed, metrics = checkpoint_with_metrics(lookup, size=F.sum(row_bytes))
    return (
        F.broadcast(checkpointed)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else checkpointed
    )


def row_key(id_column: str = "doc_id") -> Column:
    """Hash the id and ``text`` into a key that distinguishes rows with null or duplicate ids."""
    return F.xxhash64(F.col(id_column).cast("bigint"), sanitize_text())


def drop_rejected_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents that match a rejected row on both ``doc_id`` and ``key`` (see `row_key`)."""
    rejected_keys = checkpoint_and_broadcast_if_small(
        rejected.select("doc_id", "key").distinct()
    ).alias("gone")
    keyed_documents = documents.select(
        F.struct("*").alias("row"), row_key().alias("own_key")
    )
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("gone.doc_id")) & (
        F.col("own_key") == F.col("key")
    )
    return keyed_documents.join(rejected_keys, join_condition, "left_anti").select(
        "row.*"
    )
