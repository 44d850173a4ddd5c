"""Parquet tables that support upserts and appends, writing only the affected partitions."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources import filesystem
from ledgerloom.sources.outputs import Output
from ledgerloom.sources.scratch import checkpoint_with_metrics

# A partition is compacted after this many appends.
MAX_APPENDS = 16
# A period is split into more hash buckets when its average bucket size exceeds this threshold.
BUCKET_BYTES = 64 * 1024**2

# Partition id = period + _MAX_PERIODS * bucket. The buckets of a period form a binary tree:
# 0 is the whole period, 1 and 2 are its halves, 3 to 6 its quarters, and so on.
_MAX_PERIODS = 1_000_000


class ChangeSet(NamedTuple):
    """Materialized rows and the ids of the table partitions they affect."""

    rows: DataFrame
    partitions: list[int]


Rows = DataFrame | ChangeSet


class IncrementalTable:
    """A partitioned table with atomic commits.

    ``period`` is a low-cardinality integer expression over the key columns, such as a month. As a
    period grows, it is split into hash buckets on the key columns ``bucket_by``. A change reads and
    rewrites only the affected buckets, so its cost scales with its own size. A bulk-loaded period
    is not split until a change affects it, so periods that never change are written once. A change
    with the same ``label`` as the previous one is skipped, making batch replays idempotent.

    Each file is sorted by ``sort_by``, so filters on those columns can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Column,
        bucket_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.output = Output(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.period = period
        self.bucket_by = bucket_by
        self.sort_by = sort_by

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.output.current() is not None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions`` and their sub-buckets."""
        paths = [f"{self.output.path}/{part}" for part in self._parts(partitions)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def locate(self, rows: Rows) -> ChangeSet:
        """Conform rows to the table schema, checkpoint them, and collect their partition ids."""
        if isinstance(rows, ChangeSet):
            return rows
        partitions = F.collect_set(self._partition())
        checkpointed, metrics = checkpoint_with_metrics(
            rows.to(self.schema), partitions=partitions
        )
        return ChangeSet(checkpointed, list(metrics["partitions"]))

    def split(self, changes: ChangeSet) -> tuple[ChangeSet, DataFrame]:
        """Split a change set into changes to existing periods and rows for new periods."""
        periods = list(self._depths())
        in_existing_period = self.period.isin(periods)
        partitions = [
            pid for pid in changes.partitions if pid % _MAX_PERIODS in periods
        ]
        return ChangeSet(
            changes.rows.filter(in_existing_period), partitions
        ), changes.rows.filter(~in_existing_period)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows without shuffling them or checking for existing keys.

        Each task writes one file per partition present in its rows, so the input should be sorted
        by period.
        """
        if not self.output.is_at(label):
            self._commit(self._placed(rows), [], label)

    def append_unseen(
        self, rows: Rows, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Insert rows whose key is not in the table. Keys must be unique; matching is null-safe."""

        def exclude_existing_keys(
            existing: DataFrame, incoming: DataFrame
        ) -> DataFrame:
            return incoming.join(
                existing,
                [incoming[key].eqNullSafe(existing[key]) for key in keys],
                "left_anti",
            )

        self._merge(rows, exclude_existing_keys, label, replace=False)

    def upsert(
        self,
        rows: Rows,
        keys: Sequence[str],
        label: str | None = None,
        additions: DataFrame | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key. Keys must not be null.

        ``additions`` are rows whose keys are known to be new. They are appended in the same commit
        without triggering a partition rewrite and, as with `append`, should be sorted by period.
        A row that fails the ``keep`` condition acts as a delete for its key.
        """

        def replace_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            unmatched = salted_join(
                existing, incoming.select(*keys).distinct(), keys, "left_anti"
            )
            return unmatched.unionByName(incoming)

        self._merge(
            rows, replace_by_key, label, replace=True, additions=additions, keep=keep
        )

    def add_up(self, rows: Rows, keys: Sequence[str], label: str | None = None) -> None:
        """Upsert rows, one per key, adding their non-key values to the existing totals."""

        def sum_by_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            sums = [
                F.sum(name).alias(name)
                for name in self.schema.names
                if name not in keys
            ]
            return existing.unionByName(incoming).groupBy(*keys).agg(*sums)

        self._merge(rows, sum_by_key, label, replace=True)

    def _merge(
        self,
        rows: Rows,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None,
        replace: bool,
        additions: DataFrame | None = None,
        keep: Column | None = None,
    ) -> None:
        """Commit the result of ``combine(existing, incoming)`` for the affected partitions."""
        if self.output.is_at(label):
            return
        target_depths = {}
        if self._parts():
            incoming, partitions = self.locate(rows)
            if replace:
                target_depths = self._overgrown_periods(partitions)
                partitions = [*partitions, *target_depths]
            merged = combine(self.read(partitions), incoming)
        else:
            merged, partitions = rows if isinstance(rows, ChangeSet) else (rows, None)

        def filter_and_partition(df: DataFrame) -> DataFrame:
            return self._placed(df if keep is None else df.filter(keep), target_depths)

        if additions is None:
            output_rows = _repartition_for_write(filter_and_partition(merged))
        else:
            # Without a shuffle, every task would write a file for each bucket of a split period.
            is_bucketed = self.period.isin(list(self._cut_periods(target_depths)))
            shuffled = _repartition_for_write(
                filter_and_partition(merged.unionByName(additions.filter(is_bucketed)))
            )
            output_rows = shuffled.unionByName(
                filter_and_partition(additions.filter(~is_bucketed))
            )
        self._commit(output_rows, partitions, label, replace)

    def _commit(
        self,
        partitioned_rows: DataFrame,
        affected_partitions: Collection[int] | None,
        label: str | None,
        replace: bool = True,
    ) -> None:
        """Commit a version, then compact fragmented partitions and split oversized periods.

        Only ``affected_partitions`` are replaced or split; None means all partitions.
        """
        replaced_partitions = affected_partitions if replace else []
        if self.sort_by:
            # This replaces the sort by partition column that the writer would otherwise add.
            partitioned_rows = partitioned_rows.sortWithinPartitions(
                "part", *self.sort_by
            )

        def write_version(folder: str) -> list[str]:
            partitioned_rows.write.partitionBy("part").parquet(folder)
            version = folder.rsplit("/", 1)[1]
            names = filesystem.list_names(self.spark, folder)
            new_parts = [
                f"{version}/{name}" for name in names if name.startswith("part=")
            ]
            return (
                sorted(set(self._parts()) - set(self._parts(replaced_partitions)))
                + new_parts
            )

        self.output.add_version(write_version, label)
        fragment_counts = Counter(map(_parse_partition_id, self._parts()))
        target_depths = self._overgrown_periods(affected_partitions)
        to_rewrite = [
            *target_depths,
            *[pid for pid, count in fragment_counts.items() if count >= MAX_APPENDS],
        ]
        if to_rewrite:
            self._commit(
                _repartition_for_write(
                    self._placed(self.read(to_rewrite), target_depths)
                ),
                to_rewrite,
                label,
            )

    def _overgrown_periods(self, partitions: Collection[int] | None) -> dict[int, int]:
        """Map each oversized period among ``partitions`` to its required bucket tree depth."""

        def get_size(part: str) -> int:
            return filesystem.size(self.spark, f"{self.output.path}/{part}")

        oversized_parts = [
            part for part in self._parts(partitions) if get_size(part) > BUCKET_BYTES
        ]
        periods = {_parse_partition_id(part) % _MAX_PERIODS for part in oversized_parts}
        bucket_counts = {
            period: sum(map(get_size, self._parts([period]))) // BUCKET_BYTES
            for period in periods
        }
        depths = self._depths()
        return {
            period: n.bit_length()
            for period, n in bucket_counts.items()
            if n.bit_length() > depths[period]
        }

    def _depths(self) -> dict[int, int]:
        partitions = map(_parse_partition_id, self._parts())
        return {
            pid % _MAX_PERIODS: (pid // _MAX_PERIODS + 1).bit_length() - 1
            for pid in partitions
        }

    def _cut_periods(self, target_depths: Mapping[int, int] | None) -> dict[int, int]:
        return {
            period: depth
            for period, depth in {**self._depths(), **(target_depths or {})}.items()
            if depth
        }

    def _partition(self, target_depths: Mapping[int, int] | None = None) -> Column:
        depths = self._cut_periods(target_depths)
        if not depths:
            return self.period
        bucket_counts = F.map_from_arrays(
            F.lit(list(depths)), F.lit([2**depth for depth in depths.values()])
        )
        num_buckets = F.coalesce(F.try_element_at(bucket_counts, self.period), F.lit(1))
        return self.period + _MAX_PERIODS * (
            num_buckets - 1 + _hash_bucket(self.bucket_by, num_buckets)
        )

    def _placed(
        self, rows: DataFrame, target_depths: Mapping[int, int] | None = None
    ) -> DataFrame:
        return rows.to(self.schema).withColumn("part", self._partition(target_depths))

    def _parts(self, partitions: Collection[int] | None = None) -> list[str]:
        version = self.output.current()
        parts = version.parts if version else []
        if partitions is None:
            return parts
        requested_ids = set(partitions)
        return [
            part
            for part in parts
            if not requested_ids.isdisjoint(
                _partition_and_ancestors(_parse_partition_id(part))
            )
        ]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a non-empty table by path, inferring its schema."""
    output = Output(spark, path)
    version = output.current()
    if version is None:
        raise FileNotFoundError(f"no complete table in {output.path}")
    return spark.read.parquet(*[f"{output.path}/{part}" for part in version.parts])


def by_month(day: Column | str) -> Column:
    """Return a monthly period expression in yyyyMM form, such as 202407.

    Dates outside 2000-2099 share one partition. A single mistyped year would otherwise create
    thousands of partitions, since the ledger fills in every day up to that date.
    """
    return F.when(
        F.year(day).between(2000, 2099), F.year(day) * 100 + F.month(day)
    ).otherwise(0)


def unpartitioned() -> Column:
    """Return a constant period expression for tables with no date to partition by."""
    return F.lit(0)


def _repartition_for_write(partitioned_rows: DataFrame) -> DataFrame:
    """Rebalance rows so that small partitions produce one file each and large ones are split."""
    return partitioned_rows.hint("rebalance", "part")


def _hash_bucket(columns: Sequence[str], num_buckets: Column) -> Column:
    """Return a bucket index from a hash's high bits, so doubling the count splits each bucket."""
    return F.shiftright(
        F.shiftrightunsigned(F.xxhash64(*columns), 32) * num_buckets, 32
    )


def _partition_and_ancestors(partition: int) -> list[int]:
    """Return the ids of a partition and its ancestors in the bucket tree."""
    bucket, period = divmod(partition, _MAX_PERIODS)
    levels = range((bucket + 1).bit_length())
    return [period + _MAX_PERIODS * (((bucket + 1) >> level) - 1) for level in levels]


def _parse_partition_id(part: str) -> int:
    return int(part.rsplit("=", 1)[1])
