"""Column profiling for any flat table, scanning each column once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from ledgerloom.functions.money import safe_divide


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's ``missing`` count, missing percentage (``pct``) and rank (``place``).

    Nulls, empty strings and NaNs count as missing. Rank 1 has the most missing values.
    """
    missing_counts = [
        F.struct(
            (-F.count_if(_is_missing(df, field))).alias("negated"),
            F.lit(field.name).alias("name"),
        )
        for field in df.schema
    ]
    summary_df = df.agg(
        F.count("*").alias("rows"),
        F.sort_array(F.array(*missing_counts)).alias("counts"),
    )
    return summary_df.select("rows", F.posexplode("counts")).select(
        F.col("col.name").alias("column_name"),
        (-F.col("col.negated")).alias("missing"),
        safe_divide(F.col("col.negated") * -100, F.col("rows")).alias("pct"),
        (F.col("pos") + 1).alias("place"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, counts, mean and standard deviation, plus min/max as strings."""
    # String min/max values have no fixed size, which slows down every aggregate computed with them.
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    other_fields = [field for field in df.schema if field not in string_fields]
    profile_dfs = [
        df.agg(
            F.array(*[_column_profile(df, field) for field in fields]).alias("columns")
        )
        for fields in (other_fields, string_fields)
        if fields
    ]
    return reduce(DataFrame.unionByName, profile_dfs).select(F.inline("columns"))


def _is_missing(df: DataFrame, field: StructField) -> Column:
    column = df[field.name]
    if isinstance(field.dataType, StringType):
        return column.isNull() | (column == "")
    if isinstance(field.dataType, FloatType | DoubleType):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def _column_profile(df: DataFrame, field: StructField) -> Column:
    column = df[field.name]
    mean = stddev = F.lit(None).cast("double")
    if isinstance(field.dataType, NumericType):
        mean = F.avg(column.cast("double"))
        stddev = F.stddev_samp(column)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count(column).alias("non_null"),
        mean.alias("mean"),
        stddev.alias("stddev"),
        F.min(column).cast("string").alias("min_text"),
        F.max(column).cast("string").alias("max_text"),
    )
