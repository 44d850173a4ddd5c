"""Sigma clipping: iteratively remove each group's high outliers until none remain.

The passes run on a histogram of each group's values. A group with few enough distinct values is
packed into one row and clipped there, without further shuffles. A larger group stays distributed
across the cluster, with one aggregation per pass. Both paths share the same arithmetic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.outliers import exceeds_threshold, threshold
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_PACKED_VALUES = 100_000

_MOMENTS = ("weight", "sum", "squares")


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_passes: int,
    max_packed_values: int = MAX_PACKED_VALUES,
) -> DataFrame:
    """Sigma-clip each group of positive values for at most ``max_passes`` passes.

    Returns the keys, the number of ``passes`` that removed values, the ``kept`` and ``removed``
    counts, and the ``mean`` and ``largest`` of the retained values.
    """
    histogram = checkpoint(df.groupBy(*keys, F.col(value_col).alias("value")).count())
    group_stats = histogram.groupBy(*keys).agg(
        F.count("*").alias("distinct_values"), _min_value()
    )
    large_groups, metrics = checkpoint_with_metrics(
        group_stats.filter(F.col("distinct_values") > max_packed_values),
        groups=F.count("*"),
    )
    if not metrics["groups"]:
        return _clip_packed(histogram, keys, max_passes)
    packed = _clip_packed(
        salted_join(histogram, large_groups, keys, "left_anti"), keys, max_passes
    )
    return packed.unionByName(
        _clip_distributed(salted_join(histogram, large_groups, keys), keys, max_passes)
    )


def _clip_packed(
    histogram: DataFrame, keys: Sequence[str], max_passes: int
) -> DataFrame:
    def with_moment_terms(point: Column) -> Column:
        double_value = point["value"].cast("double")
        terms = _moment_terms(double_value, point["count"])
        return F.struct(
            point["value"].alias("value"), double_value.alias("size"), *terms
        )

    groups = histogram.groupBy(*keys).agg(
        F.sum("count").alias("all"),
        _min_value(),
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("points"),
    )
    pass_numbers = F.lit(list(range(1, max_passes + 1))).cast("array<int>")
    initial_state = _clip_state(
        F.transform("points", with_moment_terms), passes=F.lit(0)
    )
    retained_count = F.col("moments.weight").cast("bigint")
    return (
        groups.withColumn(
            "end", F.aggregate(pass_numbers, initial_state, _run_packed_clip_pass)
        )
        .withColumn("moments", _sum_moments(F.col("end.points")))
        .select(
            *keys,
            "end.passes",
            retained_count.alias("kept"),
            (F.col("all") - retained_count).alias("removed"),
            _mean(F.col("moments")).alias("mean"),
            F.element_at("end.points", -1)["value"].alias("largest"),
        )
    )


def _run_packed_clip_pass(before: Column, number: Column) -> Column:
    """Return the state after one more pass, unchanged if the previous pass removed nothing."""
    points = before["points"]

    def clip(limit: Column) -> Column:
        inliers = F.filter(
            points, lambda point: ~exceeds_threshold(point["size"], limit)
        )
        has_outliers = exceeds_threshold(F.element_at(points, -1)["size"], limit)
        return F.when(has_outliers, _clip_state(inliers, number)).otherwise(before)

    # Passing the limit through an array computes it once instead of once per point.
    next_state = F.transform(F.array(_sum_moments(points, _limit)), clip)[0]
    return F.when(before["passes"] == number - 1, next_state).otherwise(before)


def _clip_state(points: Column, passes: Column) -> Column:
    return F.struct(points.alias("points"), passes.alias("passes"))


def _sum_moments(
    points: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    def merge(acc: Column, point: Column) -> Column:
        return F.struct(*[(acc[name] + point[name]).alias(name) for name in _MOMENTS])

    zero_moments = F.struct(*[F.lit(0.0).alias(name) for name in _MOMENTS])
    return F.aggregate(points, zero_moments, merge, finish)


def _clip_distributed(
    histogram: DataFrame, keys: Sequence[str], max_passes: int
) -> DataFrame:
    points = checkpoint(histogram.withColumn("removed_in", F.lit(0)))
    is_retained = F.col("removed_in") == 0
    retained_count = F.when(is_retained, F.col("count"))
    terms = _moment_terms(F.col("value").cast("double"), retained_count)
    moments = F.struct(
        *[F.sum(term).alias(name) for name, term in zip(_MOMENTS, terms)]
    )

    for pass_number in range(1, max_passes + 1):
        limits = (
            points.groupBy(*keys, "least")
            .agg(_limit(moments).alias("limit"))
            .drop("least")
        )
        is_new_outlier = is_retained & exceeds_threshold(F.col("value"), F.col("limit"))
        flagged = salted_join(points, limits, keys).withColumn(
            "removed_in",
            F.when(is_new_outlier, pass_number).otherwise(F.col("removed_in")),
        )
        points, metrics = checkpoint_with_metrics(
            flagged.drop("limit"), last=F.max("removed_in")
        )
        if metrics["last"] < pass_number:
            break

    clipped = points.groupBy(*keys, "least").agg(
        F.max("removed_in").alias("passes"),
        F.sum(retained_count).alias("kept"),
        (F.sum("count") - F.sum(retained_count)).alias("removed"),
        _mean(moments).alias("mean"),
        F.max(F.when(is_retained, F.col("value"))).alias("largest"),
    )
    return clipped.drop("least")


def _min_value() -> Column:
    return F.min("value").cast("double").alias("least")


def _moment_terms(value: Column, count: Column) -> list[Column]:
    """Return a value's contribution to each moment.

    Values are shifted by the group minimum to avoid catastrophic cancellation when computing the
    variance of large, nearly equal values.
    """
    shifted = value - F.col("least")
    terms = [count.cast("double"), count * shifted, count * shifted * shifted]
    return [term.alias(name) for name, term in zip(_MOMENTS, terms)]


def _mean(moments: Column) -> Column:
    return F.col("least") + moments["sum"] / moments["weight"]


def _limit(moments: Column) -> Column:
    weight, total, sum_squares = (moments[name] for name in _MOMENTS)
    variance = F.try_divide(
        F.greatest(sum_squares - total * total / weight, F.lit(0.0)), weight - 1
    )
    return threshold(_mean(moments), F.sqrt(variance))
