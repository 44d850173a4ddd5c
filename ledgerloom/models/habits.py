"""Compute an anomaly score for each transaction relative to its holder's history.

The history is summarized as counts and sums per holder and transaction type. Each score component
is on a negative log-likelihood scale: 0 for the holder's most common behaviour, and about 1 more for
each threefold drop in likelihood. The score is the sum of the components. Amounts and due days use
leave-one-out statistics, so an outlier cannot mask itself.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.concurrency import run_together
from ledgerloom.functions import entries
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources.scratch import checkpoint

SCORE_COMPONENTS = ("amount", "payee", "category", "timing")

_TXN_TYPE_KEY = ["holder_id", "txn_type"]
_PAYEE_KEY = [*_TXN_TYPE_KEY, "payee"]
_CATEGORY_WEEKDAY_KEY = [*_TXN_TYPE_KEY, "category", "weekday"]

# Log amounts are modelled with a Student's t distribution with these degrees of freedom.
_DEGREES_OF_FREEDOM = 6
# Variance floor: even a fixed payment is allowed to vary by about 10%.
_MIN_VARIANCE = 0.01
# Assumed variance of log amounts for a holder without other transactions.
_PRIOR_VARIANCE = 1.0
# The score when a payee who is always paid on one day of the month is paid half a month off.
_MAX_DUE_DAY_SCORE = 6.0


def score_transactions(ledger: DataFrame) -> DataFrame:
    """Return each withdrawal, deposit and card row's ``score``, components and ``main_reason``."""
    transactions = ledger.filter(entries.is_transaction()).select(
        "entry_id",
        "holder_id",
        "txn_date",
        "txn_type",
        "amount",
        entries.payee().alias("payee"),
        entries.category().alias("category"),
        F.weekday("txn_date").alias("weekday"),
    )
    payee_stats, category_weekday_stats = run_together(
        ledger.sparkSession,
        lambda: checkpoint(_payee_stats(transactions)),
        lambda: checkpoint(_category_weekday_stats(transactions)),
    )
    top_payee_counts = payee_stats.groupBy(*_TXN_TYPE_KEY).agg(
        F.max("payee_count").alias("top_payee_count")
    )
    payee_counts = payee_stats.withColumnRenamed("payee_count", "count")
    with_payee_stats = salted_join(
        transactions, payee_stats, _PAYEE_KEY, counts=payee_counts
    )
    with_payee_stats = with_payee_stats.withColumn(
        "due_day_score", _due_day_anomaly_score()
    )
    with_all_stats = salted_join(
        with_payee_stats.drop("payee", "east_sum", "north_sum"),
        category_weekday_stats.join(top_payee_counts, _TXN_TYPE_KEY),
        _CATEGORY_WEEKDAY_KEY,
        counts=category_weekday_stats,
    )
    scored = with_all_stats.withColumns(
        {
            "amount_score": _amount_anomaly_score(),
            "payee_score": F.log(F.col("top_payee_count") / F.col("payee_count")),
            "timing_score": F.col("weekday_score") + F.col("due_day_score"),
        }
    )
    score_cols = [F.col(f"{component}_score") for component in SCORE_COMPONENTS]
    reasons = [
        F.struct(score.alias("score"), F.lit(name).alias("name"))
        for name, score in zip(SCORE_COMPONENTS, score_cols)
    ]
    return scored.select(
        "entry_id",
        "holder_id",
        "txn_date",
        "txn_type",
        "amount",
        *score_cols,
        sum(score_cols).alias("score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def _log_amount() -> Column:
    return F.log1p(F.abs("amount"))


def _cyclical_day_encoding() -> tuple[Column, Column]:
    """Encode the day of the month as (cos, sin), so that the 31st is adjacent to the 1st."""
    angle = (
        2
        * math.pi
        * (F.dayofmonth("txn_date") - 1)
        / F.dayofmonth(F.last_day("txn_date"))
    )
    return F.cos(angle), F.sin(angle)


def _log_amount_aggregates(prefix: str) -> list[Column]:
    log_amount = _log_amount()
    return [
        F.count("*").alias(f"{prefix}_count"),
        F.sum(log_amount).alias(f"{prefix}_sum"),
        F.sum(log_amount * log_amount).alias(f"{prefix}_squares"),
    ]


def _payee_stats(transactions: DataFrame) -> DataFrame:
    """Aggregate log amounts and day-of-month encodings per payee."""
    day_cos, day_sin = _cyclical_day_encoding()
    return transactions.groupBy(*_PAYEE_KEY).agg(
        *_log_amount_aggregates("payee"),
        F.sum(day_cos).alias("east_sum"),
        F.sum(day_sin).alias("north_sum"),
    )


def _category_weekday_stats(transactions: DataFrame) -> DataFrame:
    """Compute category and weekday anomaly scores, with log-amount totals per transaction type."""
    type_window = Window.partitionBy(*_TXN_TYPE_KEY)
    group_stats = (
        transactions.groupBy(*_CATEGORY_WEEKDAY_KEY)
        .agg(*_log_amount_aggregates("cell"))
        .repartition(*_TXN_TYPE_KEY)
    )
    totals = group_stats.select(
        *_CATEGORY_WEEKDAY_KEY,
        F.col("cell_count").alias("count"),
        *[
            F.sum(f"cell_{stat}").over(type_window).alias(f"kind_{stat}")
            for stat in ("count", "sum", "squares")
        ],
        *[
            F.sum("cell_count")
            .over(Window.partitionBy(*_TXN_TYPE_KEY, name))
            .alias(f"{name}_count")
            for name in ("category", "weekday")
        ],
    )
    scores = {
        f"{name}_score": F.log(
            F.max(f"{name}_count").over(type_window) / F.col(f"{name}_count")
        )
        for name in ("category", "weekday")
    }
    return totals.withColumns(scores).drop("category_count", "weekday_count")


def _amount_anomaly_score() -> Column:
    """Score the amount against the payee's other payments, falling back to the transaction type."""
    log_amount = _log_amount()

    def leave_one_out_stats(
        prefix: str, prior_mean: Column, prior_variance: Column
    ) -> tuple[Column, Column]:
        """Return the mean and variance excluding this row. The prior variance counts as one row."""
        other_count = F.col(f"{prefix}_count") - 1
        other_sum = F.col(f"{prefix}_sum") - log_amount
        mean = F.when(other_count > 0, other_sum / other_count).otherwise(prior_mean)
        squared_deviations = F.greatest(
            F.col(f"{prefix}_squares") - log_amount * log_amount - other_sum * mean,
            F.lit(0.0),
        )
        return mean, (squared_deviations + prior_variance) / (other_count + 1)

    mean, variance = leave_one_out_stats(
        "payee", *leave_one_out_stats("kind", log_amount, F.lit(_PRIOR_VARIANCE))
    )
    squared_z = (log_amount - mean) ** 2 / (variance + _MIN_VARIANCE)
    return (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_z / _DEGREES_OF_FREEDOM)


def _due_day_anomaly_score() -> Column:
    """Score the deviation from the typical day of the month, if the payee's other payments have one."""
    day_cos, day_sin = _cyclical_day_encoding()
    mean_cos = (F.col("east_sum") - day_cos) / F.col("payee_count")
    mean_sin = (F.col("north_sum") - day_sin) / F.col("payee_count")
    resultant_length = F.hypot(mean_cos, mean_sin)
    deviation = F.greatest(
        resultant_length - mean_cos * day_cos - mean_sin * day_sin, F.lit(0.0)
    )
    return _MAX_DUE_DAY_SCORE / 2 * resultant_length * deviation
