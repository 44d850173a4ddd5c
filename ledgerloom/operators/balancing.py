"""Balance load across tasks with salted joins and by repartitioning inputs with few splits."""

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single task processes this many rows quickly, so smaller groups are not worth splitting.
MIN_ROWS_TO_SPLIT = 50_000

_MAX_BUCKETS = 16_384
_BUCKETS_PER_PARTITION = 64
_ROWS_PER_PARTITION = 2 * MIN_ROWS_TO_SPLIT


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A scan with at least as many partitions as there are cores is returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    counts: DataFrame | None = None,
    min_rows: int = MIN_ROWS_TO_SPLIT,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, salting the skewed join keys.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, which is the common case here. The keys are therefore counted first, in one pass
    over the key columns. Each skewed key gets a number of salts proportional to its row count, and
    only the lookup rows for those keys are replicated. Without skewed keys this is a plain join.
    No broadcast hint is applied: Spark decides based on the lookup's size.

    To skip the counting pass, provide precomputed ``counts`` with the keys and a ``count`` column.
    """
    if counts is None:
        counts = rows.select(*keys, F.lit(1).alias("count"))
    num_salts = _salts_per_key(counts, keys, min_rows)
    if num_salts is None:
        return rows.join(lookup, list(keys), how)
    # The partition id separates exact duplicate rows, and unlike a random number it is
    # deterministic across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    salted_rows = rows.withColumn("salt", F.pmod(row_hash, num_salts).cast("int"))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def key_bucket(keys: Sequence[str]) -> Column:
    """Return the key's hash bucket. There are few enough buckets to collect a count for each."""
    return F.pmod(F.xxhash64(*keys), F.lit(_MAX_BUCKETS))


def is_skewed_key(keys: Sequence[str], bucket_sizes: Mapping[int, int]) -> Column:
    """Return whether a row's key may be skewed, given the row count per `key_bucket`.

    Small keys that share a bucket with a skewed key are flagged too.
    """
    threshold = max(MIN_ROWS_TO_SPLIT, 2 * sum(bucket_sizes.values()) / _MAX_BUCKETS)
    return key_bucket(keys).isin(
        [bucket for bucket, size in bucket_sizes.items() if size > threshold]
    )


def partition_by_key(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by key, with a partition count based on ``row_count`` and at least one per core.

    Adaptive query execution sizes by shuffle bytes, which overloads tasks that widen and sort rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / _ROWS_PER_PARTITION)), *keys
    )


def _salts_per_key(
    counts: DataFrame, keys: Sequence[str], min_rows: int
) -> Column | None:
    """Return an expression for the number of salts a row's key needs, or None if no key is skewed.

    Keys are counted by hash bucket, which bounds both the shuffle and the collected counts.
    """
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(_MAX_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    bucket_sizes = dict(counts.groupBy(bucket).agg(F.sum("count")).collect())

    rows_per_salt = max(
        min_rows, sum(bucket_sizes.values()) / min(2 * num_partitions, num_buckets // 2)
    )
    salt_counts = {
        b: math.ceil(size / rows_per_salt)
        for b, size in bucket_sizes.items()
        if size > rows_per_salt
    }
    if not salt_counts:
        return None
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    return F.coalesce(F.try_element_at(salt_count_map, bucket.cast("int")), F.lit(1))
