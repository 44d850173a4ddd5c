"""Running sums, row numbers and lag/lead over groups too large for one task.

A standard window sends a whole group to one task. Here each group is split into blocks along its
sort order. One window runs within each block, a second runs over one summary row per block, and the
two are combined. The results are identical to those of the standard window.

A ``block`` expression must be non-decreasing along the sort order, and the keys must not be null.
Where supported, pass ``block=None`` if the groups are known to be small. Each group is then a
single block, which skips the summary and the join.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import checkpoint

POSITION_BLOCK_BITS = 16
DOLLARS_PER_BLOCK = 500

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def position_block(position_col: str, bits: int = POSITION_BLOCK_BITS) -> Column:
    """Bucket an integer that is unique in its group into blocks of at most ``2 ** bits`` rows."""
    return F.shiftright(position_col, bits)


def range_sort_and_checkpoint(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally and checkpoint, adding partition ID ``stretch`` and its row index ``place``.

    Sampling the range boundaries scans ``rows`` an extra time, so stage expensive inputs first.
    """
    # Break ties by input partition so that even identical rows can go to different tasks.
    sorted_df = rows.withColumn("stretch", F.spark_partition_id()).sort(
        *order, "stretch"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        sorted_df.withColumns({"stretch": F.spark_partition_id(), "place": row_index})
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Sort globally and add a zero-based row number. Return the result and its row count."""
    sorted_df = range_sort_and_checkpoint(rows, order)
    sizes = dict(sorted_df.groupBy("stretch").count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("stretch")
    )
    return (
        sorted_df.withColumn(name, offset + F.col("place")).drop("stretch", "place"),
        offsets[-1],
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | list[str],
    block: Column | None,
    values: Mapping[str, Column],
) -> DataFrame:
    """For each named value, add its sum over the preceding rows and over the whole group.

    The new columns are named ``<name>_before`` and ``<name>_total``.
    """
    if block is None:
        window = Window.partitionBy(*keys).orderBy(order)
        sums = {}
        for name, value in values.items():
            sums[f"{name}_before"] = F.zeroifnull(
                F.sum(value).over(window.rowsBetween(*_PRECEDING_FRAME))
            )
            sums[f"{name}_total"] = F.sum(value).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            )
        return rows.withColumns(sums)

    blocked_df = _with_block(rows, block)
    within_block = (
        Window.partitionBy(*keys, "block").orderBy(order).rowsBetween(*_PRECEDING_FRAME)
    )
    across_blocks = Window.partitionBy(*keys).orderBy("block")

    block_sums_df = blocked_df.groupBy(*keys, "block").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets_df = block_sums_df.select(
        *keys,
        "block",
        *[
            F.sum(n)
            .over(across_blocks.rowsBetween(*_PRECEDING_FRAME))
            .alias(f"{n}_offset")
            for n in values
        ],
        *[
            F.sum(n)
            .over(across_blocks.rowsBetween(*_UNBOUNDED_FRAME))
            .alias(f"{n}_total")
            for n in values
        ],
    )
    partial_sums_df = blocked_df.withColumns(
        {
            f"{name}_before": F.sum(value).over(within_block)
            for name, value in values.items()
        }
    )
    combined_sums = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(f"{name}_offset")
        for name in values
    }
    return (
        partial_sums_df.join(offsets_df, [*keys, "block"])
        .withColumns(combined_sums)
        .drop("block", *[f"{name}_offset" for name in values])
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carried: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the order and carried columns of the group's preceding row."""
    blocked_df = _with_block(rows, block)
    current_row = F.struct(*order, *carried)
    within_block = Window.partitionBy(*keys, "block").orderBy(*order)
    across_blocks = Window.partitionBy(*keys).orderBy("block")

    boundaries_df = (
        blocked_df.groupBy(*keys, "block")
        .agg(F.max(current_row).alias("last_row"))
        .select(*keys, "block", F.lag("last_row").over(across_blocks).alias("handover"))
    )
    return (
        blocked_df.withColumn("previous", F.lag(current_row).over(within_block))
        .join(boundaries_df, [*keys, "block"])
        .withColumn("previous", F.coalesce("previous", "handover"))
        .drop("block", "handover")
    )


def with_nearest(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | list[str],
    block: Column | None,
    values: Mapping[str, Column],
) -> DataFrame:
    """For each named value, add the nearest non-null value in the preceding and following rows.

    The new columns are named ``<name>``, ``<name>_before`` and ``<name>_after``.
    """
    if block is None:
        window, nearest_cols = Window.partitionBy(*keys).orderBy(order), {}
        for name in values:
            nearest_cols[f"{name}_before"] = F.expr(f"lag({name}) IGNORE NULLS").over(
                window
            )
            nearest_cols[f"{name}_after"] = F.expr(f"lead({name}) IGNORE NULLS").over(
                window
            )
        return rows.withColumns(dict(values)).withColumns(nearest_cols)

    blocked_df = _with_block(rows, block).withColumns(dict(values))
    within_block = Window.partitionBy(*keys, "block").orderBy(order)
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    sort_key = F.col(order) if isinstance(order, str) else F.struct(*order)

    boundary_aggs, fallback_cols, nearest_cols = [], [], {}
    for name in values:
        position = F.when(F.col(name).isNotNull(), sort_key)
        for suffix, window_fn, agg_fn in [
            ("before", "lag", F.max_by),
            ("after", "lead", F.min_by),
        ]:
            out_col = f"{name}_{suffix}"
            boundary_aggs.append(agg_fn(name, position).alias(out_col))
            fallback_cols.append(
                F.expr(f"{window_fn}({out_col}) IGNORE NULLS")
                .over(across_blocks)
                .alias(out_col)
            )
            nearest_cols[out_col] = F.expr(f"{window_fn}({name}) IGNORE NULLS").over(
                within_block
            )
    boundaries_df = blocked_df.groupBy(*keys, "block").agg(*boundary_aggs)
    return (
        blocked_df.withColumns(nearest_cols)
        .join(
            boundaries_df.select(*keys, "block", F.struct(*fallback_cols).alias("far")),
            [*keys, "block"],
        )
        .withColumns(
            {out_col: F.coalesce(out_col, f"far.{out_col}") for out_col in nearest_cols}
        )
        .drop("block", "far")
    )


def amount_distribution(
    rows: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute the exact distribution of an amount, with one row per group and distinct value.

    ``rows`` counts the rows with that value, ``rows_before`` those with a lower value and
    ``rows_total`` all rows in the group; ``sum_total`` is the sum of the group's amounts. Amounts
    are whole cents, so each block contains at most 50,000 distinct values.
    """
    histogram_df = rows.groupBy(*keys, amount_col).agg(F.count("*").alias("rows"))
    value = F.col(amount_col).cast("double")
    return running_sums(
        histogram_df,
        keys,
        order=amount_col,
        block=F.floor(value / DOLLARS_PER_BLOCK),
        values={"rows": F.col("rows"), "sum": value * F.col("rows")},
    )


def distribution_median(amount_col: str) -> Column:
    """Aggregate `amount_distribution` to the median: the mean of the one or two middle values."""
    midpoint = F.col("rows_total") / 2
    is_middle = (F.col("rows_before") <= midpoint) & (
        F.col("rows_before") + F.col("rows") >= midpoint
    )
    return F.avg(F.when(is_middle, F.col(amount_col))).cast("double")


def distribution_stddev(amount_col: str) -> Column:
    """Aggregate `amount_distribution` to the sample standard deviation (null for a single row)."""
    deviation = F.col(amount_col).cast("double") - F.col("sum_total") / F.col(
        "rows_total"
    )
    has_variance = F.col("rows") < F.col("rows_total")
    sum_squares = F.sum(
        F.when(has_variance, deviation * deviation * F.col("rows")).otherwise(0.0)
    )
    return F.sqrt(F.try_divide(sum_squares, F.sum("rows") - 1))


def _with_block(rows: DataFrame, block: Column) -> DataFrame:
    # With a nullable block, Spark would add a null filter to only one of the two branches that read
    # these rows, which would prevent them from reusing the input's shuffle.
    is_nullable = rows.select(block).schema[0].nullable
    return rows.withColumn(
        "block", F.coalesce(block, F.lit(0)) if is_nullable else block
    )
