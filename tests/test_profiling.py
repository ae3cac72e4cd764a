import math

import pytest
from pyspark.sql import functions as F

from txscore.operators import features as feat
from txscore.operators import profiling


def values(spark, xs, name="x"):
    return spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], f"{name} double")


def test_describe_interpolates_quartiles(spark):
    r = profiling.describe_numeric(values(spark, [10, 20, 30, 40, 400]), ["x"]).first()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (5, 100.0, 10.0, 400.0)
    assert r["std"] == pytest.approx(168.077363, abs=1e-6)
    assert (r.p25, r.p50, r.p75) == (20.0, 30.0, 40.0)


def test_describe_skips_null_and_nan(spark):
    r = profiling.describe_numeric(values(spark, [1, None, float("nan"), 3]), ["x"]).first()
    assert r["count"] == 2 and r["mean"] == 2.0


def test_standardize_uses_population_deviation(spark):
    df = values(spark, [10, 20, 30, 40, 400], "Amount").withColumn("k", F.monotonically_increasing_id())
    out = [r.Amount for r in feat.standardize_columns(df, ["Amount"]).orderBy("k").collect()]
    assert out[0] == pytest.approx(-0.598671, abs=1e-6)
    assert out[-1] == pytest.approx(1.995570, abs=1e-6)


def test_standardize_keeps_null_and_nan_and_constant_scale(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, 5.0, float("nan")), (3, 5.0, 1.0)], "k int, Time double, Amount double")
    rows = {r.k: r for r in feat.standardize_columns(df, ["Amount", "Time"]).collect()}
    assert rows[1].Amount is None and math.isnan(rows[2].Amount)
    assert rows[3].Amount == 0.0 and rows[1].Time == 0.0


def test_histogram_last_bin_holds_the_max(spark):
    h = profiling.histogram(values(spark, [0, 1, 2, 3, 4]), ["x"], 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 1, 2]
    assert h[0].lower == 0.0 and h[-1].upper == 4.0


def test_histogram_widens_a_constant_range(spark):
    h = profiling.histogram(values(spark, [5, 5]), ["x"], 100).collect()
    assert len(h) == 100
    assert {r.bin: r["count"] for r in h if r["count"]} == {50: 2}


def test_histogram_counts_sum_to_non_missing(spark):
    xs = [float(i % 37) * 1.3 for i in range(1000)] + [None, float("nan")]
    h = profiling.histogram(values(spark, xs), ["x"], 100).agg(F.sum("count")).first()[0]
    assert h == 1000


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(1, None), (None, float("nan")), (3, 1.0)], "a int, b double")
    got = {r.column: r.missing for r in profiling.null_counts(df).collect()}
    assert got == {"a": 1, "b": 2}


def test_overview_types_and_counts(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, float("nan"), 1)], "row_id bigint, x double, c int")
    rows = profiling.table_overview(df).orderBy("position").collect()
    assert [(r.column, r.type, r.non_missing) for r in rows] == [("row_id", "bigint", 2), ("x", "double", 1), ("c", "int", 2)]
    assert all(r.rows == 2 and r.columns == 3 for r in rows)


def test_class_shares_ranked(spark):
    df = spark.createDataFrame([(0,)] * 3 + [(1,)] * 3 + [(2,)] + [(None,)], "Class int")
    rows = profiling.class_distribution(df, "Class").orderBy("rank").collect()
    assert [(r.Class, r.rows, r.rank) for r in rows] == [(0, 3, 1), (1, 3, 2), (2, 1, 3)]
    assert rows[0].share == pytest.approx(3 / 7)


def test_approx_quartiles_within_rank_error(spark):
    xs = list(range(10000))
    r = profiling.approx_quartiles(values(spark, xs), ["x"], 0.01).first()
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert abs(v - q * 10000) <= 0.01 * 10000


def test_preview_smallest_keys(spark):
    df = spark.createDataFrame([(k,) for k in [5, 3, 9, 1, 7, 2]], "k int")
    assert [r.k for r in profiling.preview(df, "k", 5).collect()] == [1, 2, 3, 5, 7]


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np

    from txscore.operators import ordered

    rng = random.Random(2)
    rows = [(float(rng.randint(0, 500)), rng.gauss(0, 1) if rng.random() > 0.01 else None) for _ in range(20000)]
    df = spark.createDataFrame(rows, "a double, b double")
    old = ordered.INSIDE_ROWS
    ordered.INSIDE_ROWS = 2  # narrow more than once
    try:
        got = {(r.column, r.q): r.value for r in ordered.exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    finally:
        ordered.INSIDE_ROWS = old
    for i, c in enumerate(["a", "b"]):
        vals = np.array([r[i] for r in rows if r[i] is not None])
        for q in [0.0, 0.25, 0.5, 0.75, 1.0]:
            assert got[(c, q)] == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_of_tied_values(spark):
    """Values that nearly all rows share are counted before any are ranked."""
    import numpy as np

    from txscore.operators.ordered import exact_quantiles

    two = [0.0] * 19_990 + [1.0] * 10
    mostly = [5.0] * 15_000 + [i / 7 for i in range(5_000)]
    few = [3.0, 1.0, None, float("nan"), float("inf")] + [None] * 19_995
    df = spark.createDataFrame(list(zip(two, mostly, few)), "two double, mostly double, few double")
    qs = [0.0, 0.25, 0.5, 0.9995, 1.0]
    got = {(r.column, r.q): r.value for r in exact_quantiles(df, ["two", "mostly"], qs).collect()}
    for name, values in (("two", two), ("mostly", mostly)):
        assert [got[name, q] for q in qs] == pytest.approx([float(np.percentile(values, 100 * q)) for q in qs], abs=1e-9)
    got = {r.q: r.value for r in exact_quantiles(df, ["few"], [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got == {0.0: 1.0, 0.25: 2.0, 0.5: 3.0, 1.0: float("inf")}
