import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txscore.operators.metrics import ranking_quality
from txscore.operators.ordered import running_sums
from txscore.operators.profiling import class_histogram, feature_drift


def quality(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    return ranking_quality(df, "score", F.col("label") == 1).first()


def test_ranking_quality_of_four_rows(spark):
    row = quality(spark, [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)])
    assert (row.positives, row.negatives) == (2, 2)
    assert row.roc_auc == pytest.approx(0.75)
    assert row.average_precision == pytest.approx(5 / 6)


def test_ranking_quality_equals_all_pairs_with_ties_and_missing_scores(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(12) / 4, rng.randrange(4) == 0) for _ in range(300)]
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    auc = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / len(pos) / len(neg)
    precision = sum(sum(y for s, y in rows if s >= p) / sum(s >= p for s, _ in rows) for p in pos) / len(pos)
    row = quality(spark, [(s, int(y)) for s, y in rows] + [(None, 1), (math.nan, 1), (None, 0)])
    assert (row.positives, row.negatives) == (len(pos), len(neg))
    assert row.roc_auc == pytest.approx(auc)
    assert row.average_precision == pytest.approx(precision)


def test_ranking_quality_is_undefined_without_a_class(spark):
    row = quality(spark, [(0.5, 1)])
    assert row.roc_auc is None and row.average_precision == 1.0
    row = quality(spark, [(0.5, 0), (0.1, None)])
    assert row.negatives == 2 and row.roc_auc is None and row.average_precision is None
    assert tuple(quality(spark, [])) == (0, 0, None, None)


def test_running_sums_within_groups(spark):
    rows = [(g, i, (i * 7 + g) % 5) for g in range(3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, i int, v int").repartition(5)
    found = {(r.g, r.i): r.v_upto for r in running_sums(df, "i", ["v"], by=["g"]).collect()}
    assert found == {(g, i): sum(v for h, j, v in rows if h == g and j <= i) for g, i, _ in rows}


def test_feature_drift(spark):
    schema = "a double, b double, c double, d double"
    old = spark.createDataFrame([(1.0, 0.0, 1.0, None), (2.0, 0.0, 2.0, 1.0), (3.0, -0.0, 2.0, math.nan), (4.0, 5.0, None, 2.0)], schema)
    new = spark.createDataFrame([(3.0, -0.0, 7.0, None), (4.0, 0.0, 8.0, None), (5.0, 0.0, 9.0, math.nan), (6.0, 5.0, 9.0, None)], schema)
    found = {r.feature: tuple(r)[1:] for r in feature_drift(old, new, ["a", "b", "c", "d"]).collect()}
    assert found == {"a": (4, 4, 0.5), "b": (4, 4, 0.0), "c": (3, 4, 1.0), "d": (2, 0, None)}


def test_class_histogram(spark):
    rng = np.random.default_rng(1)
    rows = [(float(x), int(y)) for x, y in zip(rng.normal(size=400), rng.integers(0, 2, 400))]
    df = spark.createDataFrame(rows + [(None, 2), (math.nan, 0)], "score double, label int")
    found = class_histogram(df, "score", "label", 10).collect()
    assert len(found) == 20
    edges = np.histogram_bin_edges([x for x, _ in rows], 10)
    for label in (0, 1):
        scores = [x for x, y in rows if y == label]
        ordered = sorted((r for r in found if r.label == label), key=lambda r: r.bin)
        assert [r["count"] for r in ordered] == np.histogram(scores, edges)[0].tolist()
        assert [r.tail_share for r in ordered] == pytest.approx([sum(r["count"] for r in ordered[i:]) / len(scores) for i in range(10)])
        assert [r.lower for r in ordered] == pytest.approx(edges[:-1])


def test_class_histogram_of_equal_scores(spark):
    df = spark.createDataFrame([(2.0, 1), (2.0, 1)], "score double, label int")
    rows = class_histogram(df, "score", "label", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0].lower == 1.5 and rows[3].upper == 2.5
