"""Repeatable synthetic anomaly injection for evaluation sets.

The producer labels each transaction by drawing its amount: with
probability 0.15 from an out-of-range band (half 500-1000, half
0.01-4.99), otherwise from 20-200. Here each draw is a uniform number made
from a seeded 64-bit hash of the row key and a draw index, so the result
depends only on the seed and the key: any partitioning and any rerun give
identical rows, and no state or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANOMALY_RATE = 0.15
NORMAL_BAND = (20.0, 200.0)
HIGH_BAND = (500.0, 1000.0)
LOW_BAND = (0.01, 4.99)

_TWO_POW_53 = float(2**53)


def hashed_uniform(key: Column, seed: int, draw: int) -> Column:
    """A uniform number in [0, 1) from the seed, the draw index and the key."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(draw).cast("bigint"), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def _between(u: Column, band: tuple[float, float]) -> Column:
    lo, hi = band
    return F.lit(lo) + u * F.lit(hi - lo)


def inject_anomalies(df: DataFrame, key: str, seed: int = 42, rate: float = ANOMALY_RATE) -> DataFrame:
    """Add ``injected`` (1 for an out-of-range draw), ``band`` ('high',
    'low' or 'normal') and ``injected_amount`` rounded to 2 decimals."""
    k = F.col(key)
    injected = hashed_uniform(k, seed, 0) < F.lit(rate)
    high = hashed_uniform(k, seed, 1) < F.lit(0.5)
    u = hashed_uniform(k, seed, 2)
    band = F.when(~injected, F.lit("normal")).when(high, F.lit("high")).otherwise(F.lit("low"))
    amount = (
        F.when(~injected, _between(u, NORMAL_BAND))
        .when(high, _between(u, HIGH_BAND))
        .otherwise(_between(u, LOW_BAND))
    )
    return df.withColumns(
        {
            "injected": injected.cast("int"),
            "band": band,
            "injected_amount": F.round(amount, 2),
        }
    )
