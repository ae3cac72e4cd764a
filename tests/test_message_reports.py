"""Reports over messages and the producer's log, against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txscore.plans import sender
from txscore.plans import transactions as tx


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    """Decoded messages with their arrival watermark, one row per record."""
    columns = ["msg_id", "transaction_id", "amount", F.unix_micros("event_time").alias("t"), F.unix_micros("received_at").alias("arrived")]
    df = tx.decode_transaction_messages(spark, odd_dir).select(*columns).toPandas()
    timed = df[df.t.notna()].sort_values(["arrived", "msg_id"]).astype({"t": "int64"})
    timed["watermark"] = timed.t.cummax().shift() - 300_000_000
    return timed


def score(events, size, slide):
    """One row per event and window of ``size`` seconds, with its z-score."""
    size, slide = size * 1_000_000, slide * 1_000_000
    parts = [events.assign(start=events.t // slide * slide - k * slide) for k in range(size // slide)]
    rows = pd.concat(parts)
    groups = rows.groupby("start").amount
    std = groups.transform("std")
    z = (rows.amount - groups.transform("mean")).abs() / std.clip(lower=1e-9)
    rows["z"] = z.where(std > 0, 0.0).where(rows.amount.notna())
    return rows.assign(end=rows.start + size)


def keys(df):
    rows = df.select("msg_id", F.unix_micros("window.start").alias("start")).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


def pairs(rows):
    return set(zip(rows.msg_id.tolist(), rows.start.tolist()))


@pytest.mark.parametrize(
    "job, size, slide",
    [
        (tx.transaction_alerts_batch, 60, 30),
        (tx.tumbling_window_alerts, 60, 60),
        (tx.hourly_window_alerts, 3600, 1800),
        (tx.daily_window_alerts, 86400, 43200),
    ],
)
def test_alerts_of_each_window_size(spark, odd_dir, events, job, size, slide):
    rows = score(events, size, slide)
    assert keys(job(spark, odd_dir)) == pairs(rows[rows.z > 3])


def test_alert_counts_and_totals(spark, odd_dir, events):
    rows = score(events, 60, 30)
    flags = (rows.z > 3).groupby(rows.start).agg(["size", "sum"])
    found = tx.alert_counts_per_window(spark, odd_dir).select(F.unix_micros("window.start"), "rows", "alerts", "alert_pct").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {s: (int(a), int(b)) for s, a, b in flags.itertuples()}
    assert all(r.alert_pct == pytest.approx(100 * r.alerts / r.rows) for r in found)
    total = tx.alert_totals(spark, odd_dir).first()
    assert (total.total, total.anomalies) == (len(rows), (rows.z > 3).sum())


def test_late_messages_correct_the_live_alerts(spark, odd_dir, events):
    late = lambda rows: rows.end <= rows.watermark
    final = score(events, 60, 30)
    live = final[~late(final)]
    groups = live.groupby("start").amount
    std = groups.transform("std")
    z = ((live.amount - groups.transform("mean")).abs() / std.clip(lower=1e-9)).where(std > 0, 0.0)
    before, after = pairs(live[z > 3]), pairs(final[final.z > 3])
    changes = tx.correct_alerts_after_late_messages(spark, odd_dir)
    assert late(final).any() and before != after
    assert keys(changes.where("change = 'added'")) == after - before
    assert keys(changes.where("change = 'withdrawn'")) == before - after


def test_null_counts(spark, odd_dir):
    decoded = tx.decode_transaction_messages(spark, odd_dir).select("transaction_id", "amount", F.unix_micros("event_time").alias("event_time")).toPandas()
    found = {r.field: (r.nulls, r.rows) for r in tx.message_field_null_counts(spark, odd_dir).collect()}
    assert found == {c: (int(decoded[c].isna().sum()), len(decoded)) for c in decoded.columns}


def test_alert_quality_and_recall_against_the_log(spark, odd_dir, events):
    log = spark.read.parquet(f"{odd_dir}/sender_log.parquet").select("seq", "transaction_id", "amount", "status").toPandas()
    log = log.drop_duplicates("seq")
    minute = score(events, 60, 30)
    alerted = set(minute[minute.z > 3].transaction_id.dropna())

    items = log.drop_duplicates("transaction_id")
    label, predicted = items.status == "anomaly", items.transaction_id.isin(alerted)
    hits = (label & predicted).sum()
    report = {r["class"]: r for r in sender.alert_quality_vs_injected(spark, odd_dir).collect()}
    assert report[1].support == label.sum() and report[0].support == (~label).sum()
    assert report[1].precision == pytest.approx(hits / predicted.sum())
    assert report[1].recall == pytest.approx(hits / label.sum())
    overall = sender.alert_overall_quality(spark, odd_dir).first()
    assert overall.accuracy == pytest.approx(np.mean(label == predicted))
    assert overall.macro_recall == pytest.approx((report[0].recall + report[1].recall) / 2)

    high = set(log[(log.status == "anomaly") & log.amount.between(500, 1000)].transaction_id)
    found = {r.window_size: r for r in sender.alert_recall_by_window_size(spark, odd_dir).collect()}
    for name, size in {"1 minute": 60, "1 hour": 3600, "1 day": 86400}.items():
        rows = score(events, size, size // 2)
        flagged = len(high & set(rows[rows.z > 3].transaction_id))
        assert (found[name].injected, found[name].flagged) == (len(high), flagged)
        assert found[name].recall == pytest.approx(flagged / len(high))
