import datetime as dt
import random

from txscore.operators import messages as msg

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def brute_force(rows, delay=300):
    out = {}
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    latest = None
    for msg_id, _, t, _ in ordered:
        if latest is not None:
            wm = latest - delay
            s = (t // 30) * 30
            missed = sum(1 for start in (s, s - 30) if start + 60 <= wm)
            if missed:
                out[msg_id] = (missed, float(latest - t))
        latest = t if latest is None else max(latest, t)
    return out


def test_late_rows_match_a_replay(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        t = i * 2
        if rng.random() < 0.1:
            t -= rng.choice([100, 400, 1000, 5000])
        rows.append((i, f"t{i}", t, i * 2.0 + rng.random()))
    df = spark.createDataFrame(
        [(m, tid, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=r)) for m, tid, t, r in rows],
        "msg_id long, transaction_id string, event_time timestamp, received_at timestamp",
    )
    got = {r.msg_id: (r.windows_missed, r.behind_seconds) for r in msg.late_beyond_delay(df).collect()}
    assert got == brute_force([(m, tid, t, r) for m, tid, t, r in rows])


def test_lateness_bands_cover_everything(spark):
    rows = [
        (1, None, T0), (2, T0, T0 - dt.timedelta(seconds=1)), (3, T0, T0 + dt.timedelta(seconds=5)),
        (4, T0, T0 + dt.timedelta(seconds=30)), (5, T0, T0 + dt.timedelta(minutes=3)),
        (6, T0, T0 + dt.timedelta(minutes=30)), (7, T0, T0 + dt.timedelta(hours=3)), (8, T0, T0 + dt.timedelta(days=2)),
    ]
    df = spark.createDataFrame(rows, "msg_id long, event_time timestamp, received_at timestamp")
    got = {r.band: r.messages for r in msg.lateness_profile(df).collect()}
    assert got == {b: 1 for b in msg.ALL_BANDS}
