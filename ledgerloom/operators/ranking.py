"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the one-based row number within each group. Use only for small groups."""
    return df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Groups may be of any size: Spark also applies the limit before the shuffle, so each task emits
    at most ``n`` rows per group.
    """
    return with_rank(df, keys, order).filter(F.col("place") <= n)


def argmax_name(name_col: str, measure_col: str) -> Column:
    """Aggregate to the name with the largest measure; ties go to the first in code point order."""
    return F.min(F.struct((-F.col(measure_col)).alias("negated"), name_col))[name_col]
