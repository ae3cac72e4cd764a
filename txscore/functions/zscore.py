"""Z-score expressions for window scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest deviation a window may have; guards the division in z-scores.
STD_FLOOR = 1e-9
# An absolute z-score strictly above this raises an alert.
ANOMALY_THRESHOLD = 3.0


def floor_stddev(std: Column, floor: float = STD_FLOOR) -> Column:
    """Raise a null, zero or tiny deviation to ``floor``."""
    return F.greatest(std, F.lit(floor))


def abs_zscore(value: Column, mean: Column, std: Column, floor: float = STD_FLOOR) -> Column:
    """``|value - mean| / max(std, floor)``.

    Zero when the deviation is zero or undefined (a constant or one-value
    window), so rounding error in the mean is never divided by the floor;
    null when the value is null.
    """
    z = F.abs(value - mean) / floor_stddev(std, floor)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        std.isNull() | (std == 0), F.lit(0.0)
    ).otherwise(z)


def flag_anomalies(z: Column, threshold: float = ANOMALY_THRESHOLD) -> Column:
    """1.0 when ``z`` is strictly above the threshold, else 0.0 (null too)."""
    return F.when(z > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
