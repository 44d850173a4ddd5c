"""Outlier-robust linear regression with per-season offsets, fitted from aggregated sums."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalties shrink the coefficients towards zero to avoid overfitting small samples.
_FEATURE_PRIOR = 0.5
_SEASON_PRIOR = 200.0
_FIT_ITERATIONS = 3


@dataclass(frozen=True)
class SeasonalModel:
    """A linear model with a weight per feature column and an offset per one-based season."""

    weights: dict[str, float]
    offsets: list[float]

    def prediction(self, season: Column) -> Column:
        """Return the predicted value for each row."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, F.element_at(F.lit(self.offsets), season))


def fit_seasonal_model(
    training_df: DataFrame,
    features: Sequence[str],
    outcome: Column,
    season: Column,
    seasons: int,
    usual_miss: float,
) -> SeasonalModel:
    """Fit a ridge regression with Huber weights, downweighting residuals beyond ``usual_miss``.

    Each iteration makes one pass over the training data and collects one row of sums per season.
    """
    columns = [*map(F.col, features), F.lit(1.0), outcome]
    priors = [_FEATURE_PRIOR] * len(features) + [_SEASON_PRIOR] * seasons
    weight = F.col("weight")
    sums = F.array(
        *[F.array(*[F.sum(weight * a * b) for b in columns]) for a in columns[:-1]]
    )

    huber_weight = F.lit(1.0)
    for _ in range(_FIT_ITERATIONS):
        lhs, rhs = np.diag(priors), np.zeros(len(priors))
        season_sums_df = (
            training_df.withColumn("weight", huber_weight)
            .groupBy(season)
            .agg(sums.alias("sums"))
        )
        for season_number, products in sorted(season_sums_df.collect()):
            indices = [*range(len(features)), len(features) + season_number - 1]
            lhs[np.ix_(indices, indices)] += np.array(products)[:, :-1]
            rhs[indices] += np.array(products)[:, -1]
        # Round so that the model does not depend on the floating-point summation order.
        coefficients = np.linalg.solve(lhs, rhs).round(8).tolist()
        model = SeasonalModel(
            dict(zip(features, coefficients)), coefficients[len(features) :]
        )
        abs_residual = F.abs(outcome - model.prediction(season))
        huber_weight = usual_miss / F.greatest(abs_residual, F.lit(usual_miss))
    return model
