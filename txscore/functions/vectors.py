"""Array-column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reconstruction_error(x: Column, x_hat: Column) -> Column:
    """Mean squared difference of two equal-length arrays, per row."""
    squares = F.zip_with(x, x_hat, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v) / F.size(x)
