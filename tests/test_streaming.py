import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txscore.operators.messages import decode_messages
from txscore.operators.windows import score_transactions
from txscore.plans import transactions as tx
from txscore.plans import streams
from txscore.sources.messages import read_message_stream
from txscore.streaming import monitor

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def write_step(folder, step, seconds, first_id):
    bodies = [
        json.dumps({"transaction_id": f"t{first_id + k}", "amount": 100.0 + k, "timestamp": (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%SZ")}).encode()
        for k, s in enumerate(seconds)
    ]
    table = pa.table(
        {
            "msg_id": pa.array([first_id + k for k in range(len(seconds))], pa.int64()),
            "topic": pa.array(["card-transactions"] * len(seconds)),
            "partition": pa.array([0] * len(seconds), pa.int32()),
            "offset": pa.array([first_id + k for k in range(len(seconds))], pa.int64()),
            "received_at": pa.array([T0] * len(seconds), pa.timestamp("us", tz="UTC")),
            "value": pa.array(bodies, pa.binary()),
        }
    )
    pq.write_table(table, os.path.join(folder, f"step{step:02d}.parquet"))


def test_late_rows_and_window_closing(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    raw = read_message_stream(spark, src)
    scored = monitor.score_stream(monitor.decode_stream(raw), salts=3)
    query = scored.writeStream.format("memory").queryName("late_rows").outputMode("append").option(
        "checkpointLocation", str(tmp_path / "ck")
    ).start()
    steps = [list(range(30, 41)), [389], [40], [420], [41], [3600]]
    expected_new = [{}, {0: 11}, {}, {30: 12}, {}, {330: 1, 360: 1, 390: 1, 420: 1}]
    seen = {}
    next_id = 0
    try:
        for i, (secs, want) in enumerate(zip(steps, expected_new)):
            write_step(src, i, secs, next_id)
            next_id += len(secs)
            query.processAllAvailable()
            counts = {}
            for r in spark.sql("select window.start as s, count(*) as n from late_rows group by window.start").collect():
                counts[int((r.s.replace(tzinfo=UTC) - T0).total_seconds())] = r.n
            new = {k: v - seen.get(k, 0) for k, v in counts.items() if v != seen.get(k, 0)}
            assert new == want, (i, new)
            seen = counts
    finally:
        query.stop()


def test_stream_equals_batch_on_closed_windows(spark, small_dir):
    stream_rows = streams.score_transaction_stream(spark, small_dir)
    timed = tx.timed_transactions(spark, small_dir)
    watermark = timed.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=5)
    batch = tx.score_transactions_batch(spark, small_dir).where(F.col("window.end") <= F.lit(watermark))
    key = ["msg_id", "window"]
    a = {(r.msg_id, r.window.start): r for r in stream_rows.collect()}
    b = {(r.msg_id, r.window.start): r for r in batch.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].is_anomaly == b[k].is_anomaly
        assert (a[k].z_score is None) == (b[k].z_score is None)
        if a[k].z_score is not None:
            assert abs(a[k].z_score - b[k].z_score) <= 1e-9 * max(1.0, abs(b[k].z_score))


def test_restart_adds_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "monitor")
    for _ in range(2):
        queries = monitor.run_monitor(spark, streams.landed_stream(spark, small_dir), root, None, None, salts=2)
        for q in queries.values():
            q.awaitTermination()
    scored = spark.read.parquet(f"{root}/scored")
    assert scored.count() == scored.select("msg_id", "window").distinct().count()
    alerts = spark.read.parquet(f"{root}/alerts")
    assert alerts.count() == alerts.select("msg_id", "window").distinct().count()


def test_restart_in_the_middle_of_the_input(spark, tmp_path):
    """A run that is taken up with other session settings ends with the rows of a batch run."""
    src, root = str(tmp_path / "in"), str(tmp_path / "monitor")
    os.makedirs(src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for step, (seconds, partitions) in enumerate([(range(0, 400), "8"), (range(400, 1200), "3")]):
            write_step(src, step, list(seconds), seconds.start)
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            queries = monitor.run_monitor(spark, read_message_stream(spark, src), root, None, None)
            for q in queries.values():
                q.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    closed = F.col("window.end") <= F.lit(T0 + dt.timedelta(seconds=1199 - 300))
    events = decode_messages(spark.read.parquet(src))
    batch = score_transactions(events).where(closed)
    rows = lambda df: sorted((r.msg_id, r.window.start, round(r.z_score, 9)) for r in df.collect())
    got = rows(spark.read.parquet(f"{root}/scored"))
    assert len(got) > 1000 and got == rows(batch)


def test_live_alerts_follow_the_scored_table(spark, tmp_path):
    src, root = str(tmp_path / "in"), str(tmp_path / "monitor")
    os.makedirs(src)
    feeds = monitor.run_monitor(spark, read_message_stream(spark, src), root, "0 seconds", "0 seconds")
    try:
        for step, seconds in enumerate([[*range(0, 30)], [*range(30, 400)], [4000]]):
            write_step(src, step, seconds, step * 1000)
            feeds["scored"].processAllAvailable()
            feeds["alerts"].processAllAvailable()
    finally:
        for query in feeds.values():
            query.stop()
    scored, alerts = (spark.read.parquet(f"{root}/{name}") for name in ("scored", "alerts"))
    assert scored.count() >= 800
    assert sorted(map(tuple, alerts.collect())) == sorted(map(tuple, monitor.alert_rows(scored).collect()))


def test_busy_feeds_keep_no_rows_in_the_state_store(spark, tmp_path):
    """Open windows wait in files, however many rows one trigger brings."""
    src, root = str(tmp_path / "in"), str(tmp_path / "monitor")
    os.makedirs(src)
    write_step(src, 0, [*range(0, 900)], 0)
    feeds = monitor.run_monitor(spark, read_message_stream(spark, src), root, None, None)
    assert feeds["scored"].lastProgress["stateOperators"] == []
    assert spark.read.parquet(f"{root}/scored").count() == 30 + 60 * 18
    assert feeds["alerts"].awaitTermination(60)
