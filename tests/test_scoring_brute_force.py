import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from test_reconcile import decoded_by_python
from txscore.plans import transactions

EPOCH = dt.datetime(1970, 1, 1)


def windows_of(ts, size, slide):
    us = int((ts - EPOCH).total_seconds() * 1_000_000)
    latest = (us // (slide * 1_000_000)) * slide * 1_000_000
    starts = [latest - k * slide * 1_000_000 for k in range(size // slide)]
    return [s for s in starts if s <= us < s + size * 1_000_000]


def brute_force_scores(messages, size=60, slide=30):
    members = defaultdict(list)
    for msg_id, (tid, amount, ts, _) in messages.items():
        if ts is None:
            continue
        for start in windows_of(ts, size, slide):
            members[start].append((msg_id, amount))
    scores = {}
    for start, rows in members.items():
        values = [a for _, a in rows if a is not None]
        mean = statistics.fmean(values) if values else None
        sd = statistics.stdev(values) if len(values) >= 2 else None
        for msg_id, amount in rows:
            if amount is None:
                z = None
            elif sd is None or sd == 0:
                z = 0.0
            else:
                z = abs(amount - mean) / max(sd, 1e-9)
            scores[(msg_id, start)] = (z, 1.0 if z is not None and z > 3 else 0.0, len(rows))
    return scores


@pytest.fixture(scope="module")
def odd_messages(odd_dir):
    return decoded_by_python(odd_dir)


def test_window_scores_match_brute_force(spark, odd_dir, odd_messages):
    expected = brute_force_scores(odd_messages)
    got = {}
    for r in transactions.score_transactions_batch(spark, odd_dir).collect():
        start = int((r.window.start.astimezone(dt.timezone.utc).replace(tzinfo=None) - EPOCH).total_seconds() * 1_000_000)
        got[(r.msg_id, start)] = (r.z_score, r.is_anomaly)
    assert got.keys() == expected.keys()
    for key, (z, flag, _) in expected.items():
        gz, gflag = got[key]
        assert (gz is None) == (z is None), key
        if z is not None and abs(z - 3) > 1e-9:
            assert gz == pytest.approx(z, rel=1e-9, abs=1e-9), key
            assert gflag == flag, key


def test_window_stats_rows_match_brute_force(spark, odd_dir, odd_messages):
    expected = Counter()
    for key, (_, _, n) in brute_force_scores(odd_messages).items():
        expected[key[1]] = n
    got = {
        int((r.window.start.astimezone(dt.timezone.utc).replace(tzinfo=None) - EPOCH).total_seconds() * 1_000_000): r.rows
        for r in transactions.window_amount_stats(spark, odd_dir).collect()
    }
    assert got == dict(expected)


def test_busiest_seconds_match_brute_force(spark, odd_dir, odd_messages):
    per_second = Counter(ts.replace(microsecond=0) for _, _, ts, _ in odd_messages.values() if ts is not None)
    total = sum(per_second.values())
    expected = sorted(per_second.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = transactions.busiest_event_seconds(spark, odd_dir).orderBy("rank").collect()
    assert [(r.second.astimezone(dt.timezone.utc).replace(tzinfo=None), r.rows) for r in got] == expected
    assert got[0].share == pytest.approx(expected[0][1] / total)


def test_hourly_alert_rate_adds_up(spark, odd_dir, odd_messages):
    expected = Counter()
    alerts = Counter()
    for (msg_id, _), (_, flag, _) in brute_force_scores(odd_messages).items():
        hour = odd_messages[msg_id][2].replace(minute=0, second=0, microsecond=0)
        expected[hour] += 1
        alerts[hour] += int(flag)
    got = {r.hour.astimezone(dt.timezone.utc).replace(tzinfo=None): (r.scored_rows, r.alert_rows) for r in transactions.hourly_alert_rate(spark, odd_dir).collect()}
    assert got == {h: (expected[h], alerts[h]) for h in expected}
