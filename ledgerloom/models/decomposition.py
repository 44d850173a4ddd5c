"""Decompose daily spending and income into trend, seasonal and residual components.

All components are fitted jointly by least squares, so that rent on the first of the month is not
mistaken for weekly seasonality, nor seasonality for a trend. Spark aggregates the ledger to one row
per holder and day, which bounds each group's size by its date range; NumPy then fits each group.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analysis.totals import compute_daily_totals

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEASURES = ("spend", "income")
COMPONENTS = ("trend", "weekly", "biweekly", "monthly", "yearly")

# A component is fitted only when there are enough recorded days to distinguish it from the others.
_MIN_DAYS = {"trend": 0, "weekly": 14, "biweekly": 56, "monthly": 60, "yearly": 540}
_DAYS_PER_YEAR = 365.25
_YEARLY_HARMONICS = 3
_MAX_TREND_DEGREE = 8
# Light L2 regularization shrinks the coefficients towards 0 and makes the solution unique.
_RIDGE_PENALTY = 0.05
# Days beyond this quantile of the absolute residuals are outliers and are clipped before each fit.
_OUTLIER_QUANTILE = 0.99
_FIT_ITERATIONS = 4
# A mistyped year can produce a range of millions of days, so the output is yielded in batches.
_DAYS_PER_BATCH = 10_000


def seasonal_decomposition(ledger: DataFrame) -> DataFrame:
    """Decompose daily totals, returning one row per holder and day from their first to last date.

    Each of `MEASURES` has the daily total, a ``<measure>_<component>`` column for each of
    `COMPONENTS`, and ``<measure>_remainder``; the components and remainder sum to the total. The
    biweekly component captures what alternates from week to week, as many salaries do. ``recorded``
    is false in months in which the holder has no rows; those months are excluded from the fit.

    ``fitted_parts`` lists the components for which the holder has enough history. The others are 0
    because they cannot be estimated, not because they are absent. ``trend_degree`` is the degree of
    the trend polynomial.
    """
    suffixes = ["", *[f"_{component}" for component in (*COMPONENTS, "remainder")]]
    measure_fields = [
        f"{measure}{suffix} double" for measure in MEASURES for suffix in suffixes
    ]
    key_fields = "holder_id bigint, txn_date date"
    schema = ", ".join(
        [
            key_fields,
            "recorded boolean, fitted_parts string, trend_degree int",
            *measure_fields,
        ]
    )
    daily_totals = compute_daily_totals(ledger).withColumns(
        {name: F.col(name).cast("double") for name in MEASURES}
    )
    return daily_totals.groupBy("holder_id").applyInArrow(_decompose_holder, schema)


def _decompose_holder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    dates = table["txn_date"].to_numpy().astype("datetime64[D]")
    calendar = np.arange(dates.min(), dates.max() + 1)
    recorded = np.isin(calendar.astype("datetime64[M]"), dates.astype("datetime64[M]"))
    observed = np.zeros((len(calendar), len(MEASURES)))
    observed[(dates - calendar[0]).astype(int)] = np.column_stack(
        [table[m] for m in MEASURES]
    )

    basis = _Basis(calendar, recorded)
    weights = _fit_component_weights(
        basis.curves(calendar[recorded]), observed[recorded]
    )
    for start in range(0, len(calendar), _DAYS_PER_BATCH):
        batch_slice = slice(start, start + _DAYS_PER_BATCH)
        days = calendar[batch_slice]
        components = {
            name: matrix @ weights[name] for name, matrix in basis.curves(days).items()
        }
        components["remainder"] = observed[batch_slice] - sum(components.values())
        columns = {
            "holder_id": np.full(len(days), table["holder_id"][0].as_py()),
            "txn_date": days,
            "recorded": recorded[batch_slice],
            "fitted_parts": pa.repeat(",".join(basis.fitted), len(days)),
            "trend_degree": np.full(len(days), basis.degree, np.int32),
        }
        for index, measure in enumerate(MEASURES):
            columns[measure] = observed[batch_slice, index]
            columns |= {
                f"{measure}_{name}": values[:, index]
                for name, values in components.items()
            }
        yield pa.record_batch(columns)


class _Basis:
    """Basis functions for each component over one holder's date range."""

    def __init__(self, calendar: np.ndarray, recorded: np.ndarray) -> None:
        self.fitted = [name for name in COMPONENTS if recorded.sum() >= _MIN_DAYS[name]]
        # About one polynomial degree per year keeps the trend from absorbing the seasonality.
        num_years = max(1, int(recorded.sum() / _DAYS_PER_YEAR))
        self.degree = min(num_years, _MAX_TREND_DEGREE, len(calendar) - 1)
        self._ends = calendar[[0, -1]].astype(int)
        self._weekdays = np.bincount(calendar.astype(int) % 7, minlength=7) / len(
            calendar
        )
        self._month_days = np.bincount(_day_of_month(calendar), minlength=31) / len(
            calendar
        )

    def curves(self, days: np.ndarray) -> dict[str, np.ndarray]:
        """Return a days-by-basis-functions matrix per component, with no columns if not fitted."""
        epoch_days = days.astype(int)
        angles = (
            np.outer(epoch_days, np.arange(1, _YEARLY_HARMONICS + 1))
            * 2
            * np.pi
            / _DAYS_PER_YEAR
        )
        scaled_time = np.interp(epoch_days, self._ends, [-1, 1])
        matrices = {
            "trend": np.polynomial.legendre.legvander(scaled_time, self.degree),
            "weekly": np.eye(7)[epoch_days % 7] - self._weekdays,
            "biweekly": np.eye(7)[epoch_days % 7]
            * np.where(epoch_days % 14 < 7, 1, -1)[:, None],
            "monthly": np.eye(31)[_day_of_month(days)] - self._month_days,
            "yearly": np.hstack([np.cos(angles), np.sin(angles)]),
        }
        return {
            name: matrix if name in self.fitted else matrix[:, :0]
            for name, matrix in matrices.items()
        }


def _day_of_month(days: np.ndarray) -> np.ndarray:
    return (days - days.astype("datetime64[M]")).astype(int)


def _fit_component_weights(
    matrices: dict[str, np.ndarray], target: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit the weights of each component's basis functions for all measures at once."""
    widths = [matrix.shape[1] for matrix in matrices.values()]
    design = np.hstack(list(matrices.values()))
    penalty = np.diag(np.r_[0.0, np.full(sum(widths) - 1, _RIDGE_PENALTY)])
    solver = np.linalg.inv(design.T @ design + penalty) @ design.T

    fitted = np.median(target, axis=0)
    for _ in range(_FIT_ITERATIONS):
        bound = np.quantile(
            np.abs(target - fitted), _OUTLIER_QUANTILE, axis=0, method="lower"
        )
        weights = solver @ np.clip(target, fitted - bound, fitted + bound)
        fitted = design @ weights
    return dict(zip(matrices, np.split(weights, np.cumsum(widths)[:-1])))
