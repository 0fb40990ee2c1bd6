"""Interquartile range (IQR) bounds for detecting outliers and extreme values.

Input DataFrames must have the `q1`, `median` and `q3` columns defined by `quantiles.QUARTILES`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outlier bounds are measured from the quartiles, and extreme-value bounds from the median.
OUTLIER_IQR_MULTIPLIER = 1.5
EXTREME_IQR_MULTIPLIER = 3.0

# Round bounds and compare with a tolerance so floating-point error cannot misclassify a value.
BOUND_DECIMALS = 6
TOLERANCE = 1e-9


def _iqr_bound(base_column: str, multiplier: float, rounded: bool = True) -> Column:
    bound = F.expr(f"{base_column} + DOUBLE({multiplier}) * (q3 - q1)")
    return F.round(bound, BOUND_DECIMALS) if rounded else bound


def with_fences(quartiles: DataFrame, rounded: bool = True) -> DataFrame:
    """Add the outlier bounds (Tukey fences) `fence_low` and `fence_high`."""
    return quartiles.withColumns(
        {
            "fence_low": _iqr_bound("q1", -OUTLIER_IQR_MULTIPLIER, rounded),
            "fence_high": _iqr_bound("q3", OUTLIER_IQR_MULTIPLIER, rounded),
        }
    )


def with_thresholds(quartiles: DataFrame) -> DataFrame:
    """Add the extreme-value bounds `threshold_low` and `threshold_high`."""
    return quartiles.withColumns(
        {
            "threshold_low": _iqr_bound("median", -EXTREME_IQR_MULTIPLIER),
            "threshold_high": _iqr_bound("median", EXTREME_IQR_MULTIPLIER),
        }
    )


def is_out_of_bounds(value: str, low: str, high: str) -> Column:
    """Return whether a value is strictly outside its bounds. Null comparisons count as false."""
    condition = (
        f"`{value}` < `{low}` - {TOLERANCE} OR `{value}` > `{high}` + {TOLERANCE}"
    )
    return F.expr(f"({condition}) IS TRUE")
