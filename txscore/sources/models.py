"""Stored detectors as Parquet parameter tables.

* scaler: ``position, feature, count, mean, scale``
* forest: one row per tree, node arrays ``feature, threshold, left, right,
  n_samples, depth`` (node 0 is the root, -1 marks a leaf)
* autoencoder: one row per unit, ``layer, unit, activation, bias, weights``
* one-class machine: one row per support vector, ``weight, point``

Tables are small and fixed by the model's shape, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _save(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(path)


def save_scaler(params: DataFrame, path: str) -> None:
    _save(params, path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_forest(trees: DataFrame, path: str) -> None:
    _save(trees, path)


def load_forest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_autoencoder(layers: DataFrame, path: str) -> None:
    _save(layers, path)


def load_autoencoder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_one_class(vectors: DataFrame, path: str) -> None:
    _save(vectors, path)


def load_one_class(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_detectors(scaler: DataFrame, forest: DataFrame, autoencoder: DataFrame, root: str) -> dict[str, str]:
    """Store all three models below ``root``; returns their paths."""
    paths = {"scaler": f"{root}/scaler", "forest": f"{root}/forest", "autoencoder": f"{root}/autoencoder"}
    save_scaler(scaler, paths["scaler"])
    save_forest(forest, paths["forest"])
    save_autoencoder(autoencoder, paths["autoencoder"])
    return paths
