import os
from collections import defaultdict

import pyarrow.parquet as pq

from test_decode import python_decode
from txscore.plans import sender, transactions


def decoded_by_python(data_dir):
    out = {}
    table = pq.read_table(os.path.join(data_dir, "tx_messages.parquet"), columns=["msg_id", "received_at", "value"])
    for r in table.to_pylist():
        if r["msg_id"] not in out:
            out[r["msg_id"]] = (*python_decode(r["value"]), r["received_at"])
    return out


def test_reconcile_matches_brute_force(spark, odd_dir):
    messages = decoded_by_python(odd_dir)
    per_id = defaultdict(lambda: [0, 0, []])
    for tid, amount, ts, _ in messages.values():
        if tid is None:
            continue
        per_id[tid][0] += 1
        if amount is not None and ts is not None:
            per_id[tid][1] += 1
            per_id[tid][2].append(amount)
    sent = {}
    for r in pq.read_table(os.path.join(odd_dir, "sender_log.parquet")).to_pylist():
        sent.setdefault(r["transaction_id"], (r["amount"], r["status"]))
    expected = {}
    for tid, (amount, status) in sent.items():
        received, valid, amounts = per_id.get(tid, [0, 0, []])
        expected[tid] = (amount, status, received, valid, sum(1 for a in amounts if a == amount))
    got = {
        r.transaction_id: (r.sent_amount, r.status, r.received, r.valid, r.same_amount)
        for r in sender.reconcile_sent_and_received(spark, odd_dir).collect()
    }
    assert got == expected


def test_replay_merge_matches_brute_force(spark, odd_dir):
    messages = decoded_by_python(odd_dir)
    groups = {}
    for msg_id, (tid, amount, ts, received) in messages.items():
        if tid is None or amount is None or ts is None:
            continue
        key = (tid, amount, ts)
        first, n = groups.get(key, ((received, msg_id), 0))
        groups[key] = (min(first, (received, msg_id)), n + 1)
    got = {
        (r.transaction_id, r.amount, r.event_time.replace(tzinfo=None)): (r.first_msg_id, r.copies)
        for r in transactions.dedupe_replayed_messages(spark, odd_dir).collect()
    }
    assert got == {k: (v[0][1], v[1]) for k, v in groups.items()}
