import datetime as dt

import pytest
from pyspark.sql import functions as F

from txscore.operators import windows as win

T0 = dt.datetime(2024, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc)
SCHEMA = "msg_id long, transaction_id string, amount double, event_time timestamp"


def events(spark, amounts, seconds=None):
    seconds = seconds or [0] * len(amounts)
    rows = [(i, f"t{i}", a, T0 + dt.timedelta(seconds=s)) for i, (a, s) in enumerate(zip(amounts, seconds))]
    return spark.createDataFrame(rows, SCHEMA)


def last_row_scores(spark, amounts):
    scored = win.score_transactions(events(spark, amounts)).where(F.col("msg_id") == len(amounts) - 1)
    return scored.orderBy("window").collect()


@pytest.mark.parametrize(
    "amounts, z, flag",
    [
        ([100.0], 0.0, 0.0),
        ([100.0] * 9 + [1000.0], 2.846050, 0.0),
        ([100.0] * 10 + [1000.0], 3.015113, 1.0),
        ([100.0] * 28 + [1000.0] * 2, 3.678768, 1.0),
        ([100.0] * 27 + [1000.0] * 3, 2.949576, 0.0),
        ([123456789.01] * 30, 0.0, 0.0),
    ],
)
def test_z_score_of_last_amount(spark, amounts, z, flag):
    rows = last_row_scores(spark, amounts)
    assert len(rows) == 2  # one row per overlapping window
    for r in rows:
        assert r.z_score == pytest.approx(z, abs=1e-6)
        assert r.is_anomaly == flag


def test_null_amount_has_null_z_and_no_flag(spark):
    rows = last_row_scores(spark, [100.0, 200.0, None])
    for r in rows:
        assert r.z_score is None and r.is_anomaly == 0.0
        assert r.mean_amount == pytest.approx(150.0)


def test_one_value_window_uses_the_floor(spark):
    stats = win.window_stats(win.sliding_windows(events(spark, [5.0]), "event_time")).collect()
    assert all(s.std_amount is None and s.std_amount_safe == 1e-9 for s in stats)


def test_each_timed_event_gets_two_windows_and_null_time_none(spark):
    df = events(spark, [1.0, 2.0, 3.0], [0, 31, 95]).unionByName(
        spark.createDataFrame([(9, "t9", 4.0, None)], SCHEMA)
    )
    scored = win.score_transactions(df)
    counts = {r.msg_id: r["count"] for r in scored.groupBy("msg_id").count().collect()}
    assert counts == {0: 2, 1: 2, 2: 2}


def test_windows_align_to_epoch(spark):
    scored = win.score_transactions(events(spark, [1.0], [0])).collect()
    starts = sorted(r.window.start.replace(tzinfo=None) for r in scored)
    assert starts == [dt.datetime(2023, 12, 31, 23, 59, 30), dt.datetime(2024, 1, 1, 0, 0, 0)]


def test_salted_join_gives_the_same_rows(spark):
    df = events(spark, [float(i % 7) * 10 for i in range(200)], [i % 90 for i in range(200)])
    plain = win.score_transactions(df).select("msg_id", "window", "z_score")
    salted = win.score_transactions(df, salts=5).select("msg_id", "window", "z_score")
    assert sorted(plain.collect()) == sorted(salted.collect())


def test_tumbling_windows_give_one_row_per_event(spark):
    scored = win.score_transactions(events(spark, [1.0, 2.0], [0, 70]), "1 minute", "1 minute")
    assert scored.count() == 2


def test_double_window_alerts_need_both_windows(spark):
    # made-up amounts: one extreme value among many equal ones, all in the
    # same second, so it alerts in both windows
    df = events(spark, [100.0] * 20 + [5000.0])
    both = win.double_window_alerts(win.score_transactions(df)).collect()
    assert [r.msg_id for r in both] == [20]
    assert both[0].min_z <= both[0].max_z


def test_repartitioning_changes_no_score(spark):
    import random

    rng = random.Random(8)
    amounts = [rng.choice([rng.uniform(20, 200), rng.uniform(500, 1000), None]) for _ in range(600)]
    seconds = [rng.randint(0, 400) for _ in range(600)]
    df = events(spark, amounts, seconds)
    a = {(r.msg_id, r.window.start): (r.z_score, r.is_anomaly) for r in win.score_transactions(df).collect()}
    b = {(r.msg_id, r.window.start): (r.z_score, r.is_anomaly) for r in win.score_transactions(df.repartition(7)).collect()}
    assert a.keys() == b.keys()
    for k, (z, flag) in a.items():
        assert b[k][1] == flag or (z is not None and abs(z - 3) < 1e-9)
        assert (z is None) == (b[k][0] is None)
        if z is not None:
            assert b[k][0] == pytest.approx(z, rel=1e-9, abs=1e-12)
