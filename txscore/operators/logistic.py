"""Logistic regression by Newton steps over a table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.forest import vector_matrix
from txscore.session import cut_lineage


def derivatives(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The summed loss, gradient and curvature of ``rows(features, positive)`` in one vector.

    ``weights`` end with the intercept. Every task adds up its own rows first.
    """
    width = len(weights) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) + len(weights) ** 2)
        for batch in batches:
            x, _ = vector_matrix(batch, "features", width)
            x = np.hstack([x, np.ones((len(x), 1))])
            y = np.where(batch.column("positive").to_numpy(zero_copy_only=False), 1.0, -1.0)
            margin = y * (x @ weights)
            miss = np.exp(-np.logaddexp(0, margin))
            slope = x.T @ (-y * miss)
            curve = (x * (miss * (1 - miss))[:, None]).T @ x
            total += np.concatenate([[np.logaddexp(0, -margin).sum()], slope, curve.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    summed = rows.select("features", "positive").mapInArrow(run, "i bigint, v double").groupBy("i").agg(F.sum("v")).collect()
    return np.array([v for _, v in sorted(map(tuple, summed))])


def fit_logistic(rows: DataFrame, width: int, penalty: float, tolerance: float = 1e-8, most_steps: int = 50) -> DataFrame:
    """``position, weight`` of the model that minimizes the mean logistic loss of
    ``rows(features, positive)`` plus ``penalty`` times the squared weights.

    Position ``width`` is the intercept, which has no penalty. Features must be
    complete. Steps are halved while they don't lower the loss. With no rows all
    weights are 0; with one class only, the intercept stops after ``most_steps``.
    """
    spark = rows.sparkSession
    rows = cut_lineage(rows.select("features", "positive"))
    n, weights = rows.count(), np.zeros(width + 1)
    shrink = np.array([penalty] * width + [0.0])
    size = len(weights)

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        found = derivatives(rows, w) / n
        return found[0] + shrink @ w**2, found[1 : 1 + size] + 2 * shrink * w, found[1 + size :].reshape(size, size) + np.diag(2 * shrink)

    if n:
        loss, slope, curve = at(weights)
    for _ in range(most_steps if n else 0):
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if np.abs(step).max() < tolerance:
            break
        new = at(weights - step)
        while new[0] > loss + 1e-12 and np.abs(step).max() > tolerance:
            step = step / 2
            new = at(weights - step)
        weights, (loss, slope, curve) = weights - step, new
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "position int, weight double")


def with_probability(scaled: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``probability`` to rows with ``features``; null where a feature is missing."""
    weights = [w for _, w in sorted((r.position, r.weight) for r in model.collect())]
    product = F.zip_with("features", F.array(*[F.lit(w) for w in weights[:-1]]), lambda x, w: x * w)
    margin = F.aggregate(product, F.lit(weights[-1]), lambda total, part: total + part)
    return scaled.withColumn("probability", F.when(~F.isnan(margin), 1 / (1 + F.exp(-margin))))
