import pytest

from txscore.functions.vectors import reconstruction_error
from txscore.operators import metrics


def confusion_rows(spark):
    rows = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)]
    return spark.createDataFrame(rows, "label int, prediction int")


def test_class_report(spark):
    got = {r["class"]: r for r in metrics.report(confusion_rows(spark)).collect()}
    assert got[0].precision == pytest.approx(6 / 7) and got[0].recall == pytest.approx(0.75) and got[0].f1 == pytest.approx(0.8)
    assert got[1].precision == pytest.approx(1 / 3) and got[1].recall == pytest.approx(0.5) and got[1].f1 == pytest.approx(0.4)
    assert (got[0].support, got[1].support) == (8, 2)


def test_overall_report(spark):
    r = metrics.overall_metrics(metrics.class_metrics(confusion_rows(spark))).first()
    assert r.accuracy == pytest.approx(0.7)
    assert r.macro_f1 == pytest.approx(0.6)
    assert r.weighted_f1 == pytest.approx(0.72)
    assert r.support == 10


def test_predicted_only_class_has_zero_recall(spark):
    df = spark.createDataFrame([(0, 1), (0, 0)], "label int, prediction int")
    got = {r["class"]: r for r in metrics.report(df).collect()}
    assert got[1].support == 0 and got[1].recall == 0.0 and got[1].precision == 0.0


def test_percentile_interpolates(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)], "s double")
    r = metrics.percentile_threshold(df, "s", 0.95).first()
    assert r.cut == pytest.approx(19.05) and r.n == 20


def test_running_rate(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1)], "seq long, flag int")
    got = [r.running_pct for r in metrics.running_rate(df, "seq", "flag").orderBy("seq").collect()]
    assert got == pytest.approx([0.0, 50.0, 100 / 3, 50.0])


def test_running_rate_across_buckets_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    flags = [rng.random() < 0.2 for _ in range(3000)]
    df = spark.createDataFrame([(i * 3 + 1, int(f)) for i, f in enumerate(flags)], "seq long, flag int")
    from txscore.operators import ordered

    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")  # keep the small ranges apart
    try:
        sizes = [r["count"] for r in ordered.range_buckets(df, ["seq"]).groupBy("_bucket").count().collect()]
        got = [r.running_pct for r in metrics.running_rate(df, "seq", "flag").orderBy("seq").collect()]
    finally:
        spark.conf.set(merge, before)
    assert len(sizes) > 1 and max(sizes) < 3000 / 2
    total = 0
    expected = []
    for i, f in enumerate(flags, start=1):
        total += f
        expected.append(100.0 * total / i)
    assert got == pytest.approx(expected)


def test_reconstruction_error(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [1.0, 1.0, 1.0])], "x array<double>, y array<double>")
    assert df.select(reconstruction_error(df.x, df.y)).first()[0] == pytest.approx(5 / 3)


def test_first_k_rows_match_a_sort(spark):
    import random

    from txscore.operators.ordered import flag_first_k

    rng = random.Random(9)
    rows = [(i, float(rng.randint(0, 50))) for i in range(2000)]
    df = spark.createDataFrame(rows, "row_id long, score double")
    for k in (0, 1, 137, 1999, 2000):
        got = {r.row_id for r in flag_first_k(df, -df.score, "row_id", k).where("_first").collect()}
        expected = {rid for rid, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:k]}
        assert got == expected, k


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.95, 0.999, 1.0])
def test_exact_percentile_matches_numpy(spark, q):
    import random

    import numpy as np

    from txscore.operators import ordered

    rng = random.Random(11)
    xs = [float(rng.randint(0, 3000)) / 7 for _ in range(30000)] + [None]
    df = spark.createDataFrame([(x,) for x in xs], "s double")
    old = ordered.INSIDE_ROWS
    ordered.INSIDE_ROWS = 2  # narrow more than once
    try:
        r = ordered.exact_percentile(df, "s", q).first()
    finally:
        ordered.INSIDE_ROWS = old
    vals = np.array([x for x in xs if x is not None])
    assert r.n == len(vals)
    assert r.cut == pytest.approx(float(np.percentile(vals, q * 100)), rel=1e-12, abs=1e-12)
