import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from txscore.operators import messages as msg
from txscore.plans.transactions import quarantine_bad_messages

UTC = dt.timezone.utc
SCHEMA = "msg_id long, received_at timestamp, value binary"
RECEIVED = dt.datetime(2024, 3, 1, tzinfo=UTC)

# Made-up message bodies covering the malformed shapes a broker delivers.
CASES = [
    (b'{"transaction_id": "a", "amount": 1.5, "timestamp": "2024-03-01T00:00:00Z"}', ("a", 1.5, dt.datetime(2024, 3, 1)), None),
    (b'{"transaction_id": 7, "amount": 2, "timestamp": "2024-03-01 00:00:01"}', ("7", 2.0, dt.datetime(2024, 3, 1, 0, 0, 1)), None),
    (b'{"transaction_id": " p ", "amount": "12.5", "timestamp": "2024-03-01T00:00:00Z"}', (" p ", None, dt.datetime(2024, 3, 1)), "bad_amount"),
    (b'{"transaction_id": "n", "amount": NaN, "timestamp": "2024-03-01T00:00:00Z"}', ("n", None, dt.datetime(2024, 3, 1)), "bad_amount"),
    (b'{"transaction_id": "i", "amount": Infinity, "timestamp": "2024-03-01T00:00:00Z"}', ("i", None, dt.datetime(2024, 3, 1)), "bad_amount"),
    (b'{"transaction_id": "z", "amount": -3.0, "timestamp": "2024-03-01T02:00:00+02:00"}', ("z", -3.0, dt.datetime(2024, 3, 1)), None),
    (b'{"transaction_id": "f", "amount": 1.0, "timestamp": "2024-03-01T00:00:00.250Z"}', ("f", 1.0, dt.datetime(2024, 3, 1, 0, 0, 0, 250000)), None),
    (b'{"transaction_id": "j", "amount": 1.0, "timestamp": "junk"}', ("j", 1.0, None), "bad_time"),
    (b'{"transaction_id": "d", "amount": 1.0, "timestamp": "2024-03-01"}', ("d", 1.0, None), "bad_time"),
    (b'{"Transaction_ID": "c", "AMOUNT": 1.0, "timestamp": "2024-03-01T00:00:00Z"}', (None, None, dt.datetime(2024, 3, 1)), "missing_id"),
    (b'{"transaction_id": "e", "amount": 1.0, "timestamp": "2024-03-01T00:00:00Z", "note": "extra"}', ("e", 1.0, dt.datetime(2024, 3, 1)), None),
    (b'{}', (None, None, None), "missing_id"),
    (b'[{"transaction_id": "a"}]', (None, None, None), "not_json"),
    (b'"just text"', (None, None, None), "not_json"),
    (b"", (None, None, None), "not_json"),
    (b"   ", (None, None, None), "not_json"),
    (b'{"transaction_id": "win_', (None, None, None), "not_json"),
    (b'\xff\xfe{"transaction_id": "a"}', (None, None, None), "not_json"),
]


def raw_frame(spark, bodies):
    return spark.createDataFrame([(i, RECEIVED, b) for i, b in enumerate(bodies)], SCHEMA)


def naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


def test_decoding_rules(spark):
    decoded = {r.msg_id: r for r in msg.decode_messages(raw_frame(spark, [c[0] for c in CASES])).collect()}
    for i, (_, expected, _) in enumerate(CASES):
        r = decoded[i]
        got = (r.transaction_id, r.amount, naive(r.event_time))
        assert got == expected, CASES[i][0]


def test_quarantine_reasons(spark, tmp_path):
    raw_frame(spark, [c[0] for c in CASES]).write.parquet(str(tmp_path / "tx_messages.parquet"))
    bad = {r.msg_id: r.reason for r in quarantine_bad_messages(spark, str(tmp_path)).collect()}
    expected = {i: c[2] for i, c in enumerate(CASES) if c[2] is not None}
    assert bad == expected


def test_copies_of_a_record_count_once(spark):
    body = CASES[0][0]
    df = spark.createDataFrame([(1, RECEIVED, body), (1, RECEIVED, body), (2, RECEIVED, body)], SCHEMA)
    assert msg.decode_messages(df).count() == 2


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$")


def python_decode(value):
    """Brute-force reference decoder built on the standard json module."""
    try:
        d = json.loads(value.decode("utf-8"))
    except Exception:
        return (None, None, None)
    if not isinstance(d, dict):
        return (None, None, None)
    tid = d.get("transaction_id")
    if tid is not None and not isinstance(tid, str):
        tid = json.dumps(tid)
    a = d.get("amount")
    ok = isinstance(a, (int, float)) and not isinstance(a, bool) and math.isfinite(float(a))
    a = float(a) if ok else None
    t = d.get("timestamp")
    ts = None
    if isinstance(t, str) and ISO.match(t):
        s = t.replace(" ", "T")
        if not re.search(r"(Z|[+-]\d{2}(:?\d{2})?)$", s):
            s += "Z"
        s = s.replace("Z", "+00:00")
        m = re.match(r"^(.*T\d\d:\d\d:\d\d)(\.\d+)?(.*)$", s)
        frac = m.group(2)[:7].ljust(7, "0") if m.group(2) else ""
        try:
            ts = dt.datetime.fromisoformat(m.group(1) + frac + m.group(3)).astimezone(UTC).replace(tzinfo=None)
        except ValueError:
            ts = None
    return (tid, a, ts)


def test_decoding_matches_a_python_decoder_on_the_odd_tables(spark, odd_dir):
    path = os.path.join(odd_dir, "tx_messages.parquet")
    raw = spark.read.parquet(path).select("msg_id", "received_at", "value")
    got = {r.msg_id: (r.transaction_id, r.amount, naive(r.event_time)) for r in msg.decode_messages(raw).collect()}
    expected = {}
    for r in pq.read_table(path, columns=["msg_id", "value"]).to_pylist():
        expected.setdefault(r["msg_id"], python_decode(r["value"]))
    assert got == expected
