"""A one-to-one as-of join: matching ledger entries to the latest earlier entry of another kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_to_latest_cause(
    df: DataFrame,
    keys: Sequence[str],
    is_cause: Column,
    is_effect: Column,
    max_lag_days: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Match effects to causes with the same key that are dated at most ``max_lag_days`` earlier.

    Each effect's candidate is the latest cause, and each cause is matched only to the earliest such
    effect; ties are broken by the lowest ``entry_id``. Only the first cause and the first effect of
    a ``txn_date`` can therefore match, so the input is pre-aggregated to one row per key and day.

    Returns the keys, ``effect_id``, ``cause_id``, ``cause_date``, ``lag_days`` and the ``carried``
    columns of the cause, which must not be null.
    """
    cause_id = F.when(is_cause, F.col("entry_id"))
    daily_df = (
        df.filter(is_cause | is_effect)
        .groupBy(*keys, "txn_date")
        .agg(
            F.min(cause_id).alias("first_cause"),
            *[F.min_by(name, cause_id).alias(name) for name in carried],
            F.min(F.when(is_effect, F.col("entry_id"))).alias("effect_id"),
        )
    )
    date_window = Window.partitionBy(*keys).orderBy("txn_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_entry_date(id_col: str) -> Column:
        return F.when(F.col(id_col).isNotNull(), F.col("txn_date"))

    candidates_df = daily_df.withColumns(
        {
            "cause_id": F.last("first_cause", ignorenulls=True).over(cumulative_window),
            "cause_date": F.max(get_entry_date("first_cause")).over(cumulative_window),
            "last_effect": F.max(get_entry_date("effect_id")).over(preceding_window),
            **{
                name: F.last(name, ignorenulls=True).over(cumulative_window)
                for name in carried
            },
        }
    ).withColumn("lag_days", F.datediff("txn_date", "cause_date"))
    is_available = F.col("last_effect").isNull() | (
        F.col("last_effect") < F.col("cause_date")
    )
    is_match = (
        F.col("effect_id").isNotNull()
        & (F.col("lag_days") <= max_lag_days)
        & is_available
    )
    match_cols = ["effect_id", "cause_id", "cause_date", "lag_days"]
    return candidates_df.filter(is_match).select(*keys, *match_cols, *carried)
