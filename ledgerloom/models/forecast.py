"""Forecast each holder's spending one month ahead.

A forecast is the holder's baseline, the median monthly spend over the past year, adjusted by a few
features and by seasonality. The features are normalized by the baseline, so one model serves all
spending levels. It is trained on all holders' earlier months, with features as of the prior month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import entries
from ledgerloom.functions.dates import month_number, month_start
from ledgerloom.functions.money import total
from ledgerloom.operators.regression import fit_seasonal_model
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics

MIN_MONTHS_OF_HISTORY = 3
FEATURES = ("level", "trend", "recent", "card_bill", "usual_parts")

# Most months have a relative forecast error below this.
_HUBER_DELTA = 0.15
# Shrinks the trend towards 0 for holders with only a few months of history.
_TREND_PRIOR = 10.0
# A holder's first month counts as complete if it starts by this day.
_FULL_MONTH_MAX_START_DAY = 3


def forecast_latest_complete_month(ledger: DataFrame) -> DataFrame:
    """Backtest the forecast on the ledger's second-to-last month, using only earlier rows.

    Returns forecast and actual spend for holders with rows in that month and each of the prior three.
    """
    monthly, metrics = checkpoint_with_metrics(
        _aggregate_monthly(ledger), target=F.add_months(F.max("month_start"), -1)
    )
    target_month = F.lit(metrics["target"]).cast("date")
    month_lag = month_number(target_month) - month_number("month_start")
    actuals = (
        monthly.filter(month_lag.between(0, MIN_MONTHS_OF_HISTORY))
        .groupBy("holder_id")
        .agg(
            F.count("*").alias("months"),
            total(F.when(month_lag == 1, F.col("spend"))).alias("previous_spend"),
            total(F.when(month_lag == 0, F.col("spend"))).alias("actual"),
        )
        .filter(F.col("months") > MIN_MONTHS_OF_HISTORY)
    )
    return actuals.join(
        _forecast(monthly, metrics["target"]), "holder_id", "left"
    ).select(
        "holder_id",
        target_month.alias("target_month"),
        "previous_spend",
        "actual",
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def _forecast(monthly: DataFrame, target_month: date | None) -> DataFrame:
    """Return the ``forecast`` for holders with rows in the prior month and a positive baseline."""
    examples = checkpoint(
        _build_training_examples(
            monthly.filter(F.col("month_start") < F.lit(target_month))
        )
    )
    season = F.month("next_month")
    model = fit_seasonal_model(
        examples.filter(F.col("next_spend").isNotNull()),
        features=FEATURES,
        outcome=_clipped_ratio_to_baseline(F.col("next_spend") - F.col("usual")),
        season=season,
        seasons=12,
        usual_miss=_HUBER_DELTA,
    )
    forecast = F.col("usual") * F.greatest(1 + model.prediction(season), F.lit(0.0))
    target_examples = examples.filter(F.col("next_month") == F.lit(target_month))
    return target_examples.select("holder_id", F.round(forecast, 2).alias("forecast"))


def _aggregate_monthly(ledger: DataFrame) -> DataFrame:
    card_amount = F.when(entries.has_type(entries.CREDIT), F.col("amount"))
    return ledger.groupBy(
        "holder_id", month_start("txn_date").alias("month_start")
    ).agg(
        total(entries.spend()).alias("spend"),
        *entries.card_totals(card_amount),
        F.min("txn_date").alias("first_day"),
    )


def _build_training_examples(monthly: DataFrame) -> DataFrame:
    """Build point-in-time features for each month end, labelled with the next month's spend."""
    month_index = month_number("month_start")
    holder_window = Window.partitionBy("holder_id").orderBy("time")
    is_partial_first_month = (F.row_number().over(holder_window) == 1) & (
        F.dayofmonth("first_day") > _FULL_MONTH_MAX_START_DAY
    )
    measures = {
        name: F.col(name).cast("double") for name in ("spend", "charges", "repayments")
    }
    monthly = monthly.withColumns(measures | {"time": month_index}).withColumn(
        "is_whole", ~is_partial_first_month
    )
    spend, charges, repayments, month_index = map(F.col, [*measures, "time"])

    def mask_partial_month(value: Column) -> Column:
        return F.when(F.col("is_whole"), value)

    def rolling_median(value: Column) -> Column:
        return F.percentile(mask_partial_month(value), 0.5).over(year_window)

    year_window = holder_window.rangeBetween(-11, 0)
    quarter_window = holder_window.rangeBetween(-2, 0)
    month_count = F.count_if("is_whole").over(year_window)
    sum_cross_products = month_count * F.covar_pop(
        mask_partial_month(spend), month_index
    ).over(year_window)
    sum_squares = month_count * F.var_pop(mask_partial_month(month_index)).over(
        year_window
    )
    features = {
        "level": rolling_median(spend),
        "trend": sum_cross_products / (sum_squares + _TREND_PRIOR),
        "recent": F.avg(mask_partial_month(spend)).over(quarter_window)
        - rolling_median(spend),
        # This month's card charges reappear next month as the withdrawal that pays the bill.
        "card_bill": charges - rolling_median(repayments),
        # The sum of three medians is more robust to outlier months than the median of the sum.
        "usual_parts": sum(
            map(rolling_median, [charges, repayments, spend - charges - repayments])
        )
        - rolling_median(spend),
    }
    has_next_month = F.lead(month_index).over(holder_window) == month_index + 1
    examples = monthly.select(
        "holder_id",
        F.add_months("month_start", 1).alias("next_month"),
        F.when(has_next_month, F.lead(spend).over(holder_window)).alias("next_spend"),
        rolling_median(spend).alias("usual"),
        *[features[name].alias(name) for name in FEATURES],
    )
    normalized_features = {
        name: _clipped_ratio_to_baseline(F.col(name)) for name in FEATURES
    }
    return examples.filter(F.col("usual") > 0).withColumns(normalized_features)


def _clipped_ratio_to_baseline(amount: Column) -> Column:
    """Divide an amount by the baseline and clip to [-1, 1] to limit the influence of outliers."""
    return F.greatest(F.least(amount / F.col("usual"), F.lit(1.0)), F.lit(-1.0))
