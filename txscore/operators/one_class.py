"""One-class support vector machine with a Gaussian kernel.

The model is a weighted set of training points. A row's score is minus the
weighted sum of its kernel values with them, so that rows far from the mass of
the training rows score highest.

The dual problem needs the kernel of every pair of training points. It is solved
for at most ``FIT_ROWS`` of them, chosen by a seeded hash; all rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.forest import vector_matrix

# Training points of the fit: their kernel matrix takes 200 MB.
FIT_ROWS = 5000
# Rows scored at once in a task, each against all support vectors.
SCORE_ROWS = 200


def kernel(x: np.ndarray, points: np.ndarray, gamma: float) -> np.ndarray:
    """``exp(-gamma |x - point|^2)`` for all pairs.

    Distances are summed feature by feature, so that equal rows give equal
    values wherever they lie in a batch.
    """
    distance = np.zeros((len(x), len(points)))
    for a, b in zip(x.T, points.T):
        distance += (a[:, None] - b) ** 2
    return np.exp(-gamma * distance)


def capped_simplex(v: np.ndarray, cap: float) -> np.ndarray:
    """The nearest point to ``v`` whose parts lie in ``[0, cap]`` and sum to 1."""
    low, high = v.min() - 1.0, v.max()
    for _ in range(60):
        shift = (low + high) / 2
        if np.clip(v - shift, 0.0, cap).sum() > 1.0:
            low = shift
        else:
            high = shift
    return np.clip(v - high, 0.0, cap)


def solve_weights(k: np.ndarray, nu: float, steps: int = 1000, tolerance: float = 1e-6) -> np.ndarray:
    """Weights in ``[0, 1 / (nu n)]`` with sum 1 that minimise ``w' k w``.

    Accelerated projected gradient steps, restarted where they overshoot.
    """
    n = len(k)
    cap = max(1.0 / (nu * n), 1.0 / n)
    rate = 1.0 / np.abs(k).sum(axis=1).max()
    w = ahead = np.full(n, 1.0 / n)
    momentum = 1.0
    for _ in range(steps):
        gradient = k @ ahead
        new = capped_simplex(ahead - rate * gradient, cap)
        if gradient @ (new - w) > 0:
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        moved = np.abs(new - w).sum()
        w, momentum = new, following
        if moved < tolerance:
            break
    return w


def fit_one_class(train: DataFrame, key: str, gamma: float, nu: float, seed: int, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Support vectors ``weight, point`` of the training rows ``key, features``.

    All features must be present. Without training rows the table is empty.
    """
    order = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    rows = train.select("features").orderBy(order, key).limit(fit_rows).collect()
    vectors: list[tuple[float, list[float]]] = []
    if rows:
        points = np.array([r.features for r in rows], dtype=float)
        weights = solve_weights(kernel(points, points, gamma), nu)
        vectors = [(float(w), p.tolist()) for w, p in zip(weights, points) if w > 0]
    return train.sparkSession.createDataFrame(vectors, "weight double, point array<double>")


def one_class_scores(scaled: DataFrame, model: DataFrame, gamma: float, key: str = "row_id", width: int = 30) -> DataFrame:
    """``key, score, label`` of rows ``key, features, label``: higher is more unusual.

    A row with a null or NaN feature has no score.
    """
    vectors = model.collect()
    weights = np.array([r.weight for r in vectors])
    points = np.array([r.point for r in vectors], dtype=float).reshape(-1, width)
    shared = scaled.sparkSession.sparkContext.broadcast((weights, points))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, points = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, SCORE_ROWS):
                batch = whole.slice(start, SCORE_ROWS)
                x, ok = vector_matrix(batch, "features", width)
                score = -(kernel(x, points, gamma) * weights).sum(axis=1)
                columns = [batch.column(0), pa.array(score, mask=~ok, type=pa.float64()), batch.column(2)]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "score", "label"])

    key_type = scaled.schema[key].dataType.simpleString()
    return scaled.select(key, "features", F.col("label").cast("int").alias("label")).mapInArrow(
        run, f"{key} {key_type}, score double, label int"
    )
