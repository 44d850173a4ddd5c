"""Find and fill gaps in daily or monthly time series.

No calendar table is joined to the data. Instead, the missing periods are generated between adjacent
rows. The input has one row per key and period, so a window's size is bounded by the date range,
regardless of how many transactions a key has.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number, month_start

Unit = Literal["day", "month"]

MAX_DAYS_IN_MONTH = 31

# For each unit: the functions that convert a date to a period index and add periods to a date.
_UNITS = {"day": (F.unix_date, F.date_add), "month": (month_number, F.add_months)}


def find_missing_days(
    df: DataFrame, keys: Sequence[str], date_col: str, bitmaps: DataFrame | None = None
) -> DataFrame:
    """Find the days with no rows between each key's first and last date.

    Returns the keys, ``gap_date``, and the nearest days with rows: ``previous_active`` and
    ``next_active``. For ``bitmaps``, see `active_spans`.
    """
    return days_between_spans(
        active_spans(df, keys, date_col, bitmaps), keys, "start", "end"
    )


def active_spans(
    df: DataFrame, keys: Sequence[str], date_col: str, bitmaps: DataFrame | None = None
) -> DataFrame:
    """Return the ``start`` and ``end`` of each key's runs of active days, split at month boundaries.

    To skip a pass over the data, provide the precomputed output of `pack_days` as ``bitmaps``.
    """
    if bitmaps is None:
        bitmaps = pack_days(df, keys, date_col)
    day_bits = F.col("days")
    run_starts = _explode_bit_offsets(
        bitmaps, day_bits.bitwiseAND(F.bitwise_not(day_bits * 2))
    )
    # Adding the bit of a run's first day carries through the run and flips one extra bit.
    flipped_bits = day_bits.bitwiseXOR(day_bits + _bit_mask(F.col("offset")))
    start = F.date_add("month_start", "offset")
    end = F.date_add(start, F.bit_count(flipped_bits) - 2)
    return run_starts.select(*keys, start.alias("start"), end.alias("end"))


def pack_days(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Aggregate to one row per key and ``month_start``, with a bitmap of active days in ``days``."""
    grouped = df.groupBy(*keys, month_start(date_col).alias("month_start"))
    return grouped.agg(F.bit_or(_bit_mask(F.dayofmonth(date_col) - 1)).alias("days"))


def unpack_days(bitmaps: DataFrame, date_col: str) -> DataFrame:
    """Explode the output of `pack_days` to one row per active day, keeping the other columns."""
    return (
        _explode_bit_offsets(bitmaps, F.col("days"))
        .withColumn(date_col, F.date_add("month_start", "offset"))
        .drop("month_start", "days", "offset")
    )


def days_between_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Like `find_missing_days`, for rows that each cover the days from ``start_col`` to ``end_col``."""
    gaps = _with_previous_max_end(spans, keys, start_col, end_col).filter(
        F.datediff(start_col, "reach") > 1
    )
    return gaps.select(
        *keys,
        F.explode(
            F.sequence(F.unix_date("reach") + 1, F.unix_date(start_col) - 1)
        ).alias("gap_date"),
        F.col("reach").alias("previous_active"),
        F.col(start_col).alias("next_active"),
    ).withColumn("gap_date", F.date_from_unix_date("gap_date"))


def assign_run_ids(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Assign the same ``run`` id to overlapping or adjacent spans (gaps and islands).

    Except in a key's first run, each run's first span also gets ``free_days``, the gap before it.
    """
    gap_days = F.datediff(start_col, "reach") - 1
    with_gaps = _with_previous_max_end(spans, keys, start_col, end_col).withColumn(
        "free_days", F.when(gap_days > 0, gap_days)
    )
    running_window = Window.partitionBy(*keys).orderBy(start_col)
    return with_gaps.withColumn("run", F.count("free_days").over(running_window)).drop(
        "reach"
    )


def forward_fill(
    series: DataFrame, keys: Sequence[str], period_col: str, unit: Unit
) -> DataFrame:
    """Forward-fill each key's missing periods; ``age`` counts the periods since the source row."""
    to_index, add_periods = _UNITS[unit]
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    gap_length = F.coalesce(to_index(next_period) - to_index(period_col) - 1, F.lit(0))
    return (
        series.withColumn("repeats", gap_length)
        .withColumn("age", F.explode(F.sequence(F.lit(0), "repeats")))
        .withColumn(period_col, add_periods(period_col, "age"))
        .drop("repeats")
    )


def fill_with_zeros(
    series: DataFrame, keys: Sequence[str], period_col: str, unit: Unit
) -> DataFrame:
    """Add the missing periods between each key's first and last, with 0 in every measure."""
    measures = [name for name in series.columns if name not in (*keys, period_col)]
    zero_filled = {
        name: F.when(F.col("age") == 0, F.col(name)).otherwise(0) for name in measures
    }
    return (
        forward_fill(series, keys, period_col, unit)
        .withColumns(zero_filled)
        .drop("age")
    )


def _bit_mask(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def _explode_bit_offsets(bitmaps: DataFrame, bits: Column) -> DataFrame:
    """Explode each row to one row per set bit, with the bit's ``offset``."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(MAX_DAYS_IN_MONTH - 1)))
    return bitmaps.withColumn("offset", offsets).filter(
        F.bit_get(bits, F.col("offset")) == 1
    )


def _with_previous_max_end(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``reach``, the maximum end date of the key's preceding spans."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reach", F.max(end_col).over(preceding_window))
