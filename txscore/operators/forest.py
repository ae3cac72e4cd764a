"""Isolation forest: scoring with stored trees.

Trees are read to the driver once (at most ``trees x (2^(depth+1) - 1)``
nodes, fixed by the model, never by the data), shipped to executors as a
broadcast variable, and applied to Arrow batches with NumPy: each batch
walks all rows down one tree level at a time, so the Python cost is
``trees x depth`` vector steps per batch, not per row. The pass is
shuffle-free and keeps the table's partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txscore.session import cut_lineage

EULER_GAMMA = 0.5772156649


def average_path_length(m):
    """c(m): the mean unsuccessful-search path length in a binary search
    tree of ``m`` points; c(1) = 0, c(2) = 1."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


class PackedForest:
    """All trees as padded 2-D node arrays (tree x node)."""

    def __init__(self, rows: list[dict]):
        rows = sorted(rows, key=lambda r: r["tree_id"])
        width = max(len(r["feature"]) for r in rows)
        n = len(rows)
        self.feature = np.full((n, width), -1, dtype=np.int64)
        self.threshold = np.zeros((n, width), dtype=np.float64)
        self.left = np.full((n, width), -1, dtype=np.int64)
        self.right = np.full((n, width), -1, dtype=np.int64)
        self.leaf_path = np.zeros((n, width), dtype=np.float64)
        self.max_depth = 0
        for t, r in enumerate(rows):
            k = len(r["feature"])
            self.feature[t, :k] = r["feature"]
            self.threshold[t, :k] = r["threshold"]
            self.left[t, :k] = r["left"]
            self.right[t, :k] = r["right"]
            depth = np.asarray(r["depth"], dtype=np.float64)
            self.leaf_path[t, :k] = depth + average_path_length(np.asarray(r["n_samples"]))
            self.max_depth = max(self.max_depth, int(depth.max()))
        self.sample_size = int(rows[0]["sample_size"])
        self.norm = float(average_path_length(np.array([self.sample_size]))[0])

    def state(self) -> dict:
        """Plain arrays and numbers, safe to broadcast with standard pickle."""
        return dict(self.__dict__)

    @classmethod
    def from_state(cls, state: dict) -> "PackedForest":
        forest = cls.__new__(cls)
        forest.__dict__.update(state)
        return forest

    def mean_path(self, x: np.ndarray) -> np.ndarray:
        """Mean path length over trees for each row of ``x`` (rows x d)."""
        m = x.shape[0]
        rows = np.arange(m)
        total = np.zeros(m, dtype=np.float64)
        for t in range(self.feature.shape[0]):
            node = np.zeros(m, dtype=np.int64)
            feat_t, thr_t, left_t, right_t = self.feature[t], self.threshold[t], self.left[t], self.right[t]
            for _ in range(self.max_depth + 1):
                f = feat_t[node]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, f, 0)]
                go_left = value <= thr_t[node]
                node = np.where(inner, np.where(go_left, left_t[node], right_t[node]), node)
            total += self.leaf_path[t][node]
        return total / self.feature.shape[0]

    def score(self, mean_path: np.ndarray) -> np.ndarray:
        return np.power(2.0, -mean_path / self.norm)


def collect_forest(trees: DataFrame) -> PackedForest:
    """Read a forest table (one row per tree) into packed arrays."""
    cols = ["tree_id", "sample_size", "feature", "threshold", "left", "right", "n_samples", "depth"]
    return PackedForest([r.asDict() for r in trees.select(*cols).collect()])


def vector_matrix(batch: pa.RecordBatch, column: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """An ``array<double>`` column as a (rows x width) matrix, plus a mask of
    rows whose vector is complete (no null or NaN)."""
    arr = batch.column(batch.schema.get_field_index(column))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(-1, width) if len(flat) else np.zeros((0, width))
    ok = ~np.isnan(x).any(axis=1)
    return x, ok


def isolation_scores(scaled: DataFrame, forest: PackedForest, key: str = "row_id", width: int = 30) -> DataFrame:
    """``key, mean_path, score, label`` for rows ``key, features, label``.

    Rows with any null or NaN feature get null path and score.
    """
    spark = scaled.sparkSession
    shared = spark.sparkContext.broadcast(forest.state())
    key_type = scaled.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, mean_path double, score double, label int"

    def score_batches(batches):
        f = PackedForest.from_state(shared.value)
        for batch in batches:
            x, ok = vector_matrix(batch, "features", width)
            path = np.full(x.shape[0], np.nan)
            if ok.any():
                path[ok] = f.mean_path(x[ok])
            score = f.score(path)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index(key)),
                    pa.array(path, mask=~ok, type=pa.float64()),
                    pa.array(score, mask=~ok, type=pa.float64()),
                    batch.column(batch.schema.get_field_index("label")).cast(pa.int32()),
                ],
                names=[key, "mean_path", "score", "label"],
            )

    return scaled.select(key, "features", F.col("label").cast("int").alias("label")).mapInArrow(score_batches, out_schema)


def expected_depth_limit(sample_size: int) -> int:
    return int(math.ceil(math.log2(max(sample_size, 2))))


# --- growing a forest ----------------------------------------------------------

FOREST_SCHEMA = (
    "tree_id int, sample_size int, feature array<int>, threshold array<double>, "
    "left array<int>, right array<int>, n_samples array<int>, depth array<int>"
)


def grow_isolation_tree(x: np.ndarray, depth_limit: int, rng: np.random.Generator) -> dict:
    """One isolation tree over the rows of ``x`` as node arrays.

    A node splits on a random feature at a uniform threshold strictly inside
    that feature's range among its rows; it becomes a leaf at the depth
    limit, with one row, or when the chosen feature is constant. Nodes are
    numbered in creation order, the root is node 0.
    """
    feature, threshold, left, right, n_samples, depth = [], [], [], [], [], []
    stack = [(np.arange(x.shape[0]), 0, -1, False)]
    while stack:
        rows, d, parent, is_right = stack.pop()
        node = len(feature)
        if parent >= 0:
            (right if is_right else left)[parent] = node
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        n_samples.append(int(rows.size))
        depth.append(d)
        if d >= depth_limit or rows.size <= 1:
            continue
        f = int(rng.integers(x.shape[1]))
        values = x[rows, f]
        lo, hi = values.min(), values.max()
        if not hi > lo:
            continue
        t = float(rng.uniform(lo, hi))
        if t >= hi:
            t = float(np.nextafter(hi, lo))
        feature[node] = f
        threshold[node] = t
        go_left = values <= t
        stack.append((rows[~go_left], d + 1, node, True))
        stack.append((rows[go_left], d + 1, node, False))
    return {
        "feature": feature,
        "threshold": threshold,
        "left": left,
        "right": right,
        "n_samples": n_samples,
        "depth": depth,
    }


def tree_samples(rows: DataFrame, key: str, trees: int, size: int, total: int, seed: int) -> DataFrame:
    """``tree_id, key, features``: for each tree the ``size`` rows of all
    ``total`` ones with the smallest hash of tree and key.

    The samples are independent of each other, each a uniform draw without
    replacement. One pass keeps only the few rows whose hash is small enough
    for a tree; should a tree get too few, the pass is repeated with a higher bound.
    """
    number = lambda tree: F.xxhash64(F.lit(seed).cast("bigint"), tree, F.col(key))
    unit = lambda tree: F.shiftrightunsigned(number(tree), 11).cast("double") / F.lit(float(2**53))
    share = (size + 8.0 * math.sqrt(size) + 32.0) / max(total, 1)
    while True:
        wanted = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: unit(tree) < F.lit(share))
        near = cut_lineage(rows.select(key, "features", F.explode(wanted).alias("tree_id")))
        counts = near.groupBy("tree_id").count().agg(F.count(F.lit(1)), F.min("count")).first()
        if share >= 1.0 or (counts[0] == trees and counts[1] >= size):
            break
        share *= 2
    order = Window.partitionBy("tree_id").orderBy(number(F.col("tree_id")), key)
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size).select("tree_id", key, "features")


def fit_isolation_forest(
    train: DataFrame,
    key: str = "row_id",
    trees: int = 100,
    sample: int = 256,
    seed: int = 42,
    width: int = 30,
) -> DataFrame:
    """Grow ``trees`` isolation trees on rows ``key, features`` (complete
    vectors); returns the forest table, one row per tree.

    Each tree draws ``psi = min(sample, m)`` of the ``m`` rows on its own, and
    the trees grow in parallel, one group of ``psi`` rows per tree, in
    ``applyInPandas``.
    """
    m = train.count()
    psi = int(min(sample, m))
    depth_limit = expected_depth_limit(psi)
    per_tree = tree_samples(train, key, trees, psi, m, seed)

    def grow(pdf):
        import pandas as pd

        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values(key)
        x = np.vstack(pdf["features"].to_numpy()).astype(np.float64).reshape(-1, width)
        rng = np.random.default_rng([seed, tree_id])
        t = grow_isolation_tree(x, depth_limit, rng)
        return pd.DataFrame(
            [{"tree_id": tree_id, "sample_size": int(x.shape[0]), **t}]
        )

    return per_tree.groupBy("tree_id").applyInPandas(grow, FOREST_SCHEMA)
