"""Outlier thresholds for detecting unusually large amounts."""

from pyspark.sql import Column

DEFAULT_NUM_STDDEVS = 3.0

# Thresholds are doubles and subject to floating-point error. Without this tolerance, whether an
# amount exactly at the threshold is flagged would depend on the order in which rows were summed.
_ROUNDING_TOLERANCE = 1e-13


def threshold(
    mean: Column, stddev: Column, num_stddevs: float = DEFAULT_NUM_STDDEVS
) -> Column:
    """Return the mean plus ``num_stddevs`` standard deviations."""
    return mean + stddev * num_stddevs


def exceeds_threshold(value: Column, upper_bound: Column) -> Column:
    """Check whether a value is strictly above a positive threshold; null if the threshold is null."""
    return value.cast("double") > upper_bound * (1 + _ROUNDING_TOLERANCE)
