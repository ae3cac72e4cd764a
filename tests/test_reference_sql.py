import math
import os

import duckdb
import pytest

from txscore.plans import cards, sender

REFERENCE_SQL = {
    "sender_anomaly_totals": sender.SENDER_ANOMALY_TOTALS_SQL,
    "sender_running_anomaly_rate": sender.SENDER_RUNNING_ANOMALY_RATE_SQL,
    "card_class_shares": cards.CARD_CLASS_SHARES_SQL,
    "preview_card_rows": cards.PREVIEW_CARD_ROWS_SQL,
    "card_amount_time_histograms": cards.CARD_AMOUNT_TIME_HISTOGRAMS_SQL,
}

JOBS = {
    "sender_anomaly_totals": sender.sender_anomaly_totals,
    "sender_running_anomaly_rate": sender.sender_running_anomaly_rate,
    "card_class_shares": cards.card_class_shares,
    "preview_card_rows": cards.preview_card_rows,
    "card_amount_time_histograms": cards.card_amount_time_histograms,
}


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def sort_key(x):
    if x is None:
        return (2, "")
    if isinstance(x, float):
        return (1, "nan") if math.isnan(x) else (0, f"{x:.6e}" if abs(x) >= 1e-300 else "0")
    return (0, str(x))


def canonical(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple(sort_key(x) for x in t))


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("card_tx", "sender_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected_cur = con.execute(REFERENCE_SQL[name])
    expected_cols = [d[0] for d in expected_cur.description]
    expected = canonical(expected_cur.fetchall())
    df = JOBS[name](spark, data_dir)
    assert df.columns == expected_cols
    got = canonical(df.collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), (g, e)


def card_arrays(data_dir):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, "card_tx.parquet"))
    return {c: table.column(c).to_numpy(zero_copy_only=False).astype(float) for c in table.column_names}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_profiles_match_numpy(spark, data_root, folder):
    import numpy as np

    data_dir = os.path.join(data_root, folder)
    cols = card_arrays(data_dir)
    missing = {r.column: r.missing for r in cards.card_null_counts(spark, data_dir).collect()}
    described = {r.column: r for r in cards.describe_card_columns(spark, data_dir).collect()}
    hist = {}
    for r in cards.card_feature_histograms(spark, data_dir).collect():
        hist.setdefault(r.column, {})[r.bin] = r["count"]
    for name, x in cols.items():
        ok = x[~np.isnan(x)]
        assert missing[name] == len(x) - len(ok)
        if name == "row_id":
            continue
        d = described[name]
        assert d["count"] == len(ok)
        assert d["mean"] == pytest.approx(ok.mean(), rel=1e-9)
        assert d["std"] == pytest.approx(ok.std(ddof=1), rel=1e-9)
        assert (d.p25, d.p50, d.p75) == pytest.approx(tuple(np.percentile(ok, [25, 50, 75])), rel=1e-9)
        if name == "Class":
            continue
        lo, hi = ok.min(), ok.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 100
        bins = np.minimum(99, np.floor((ok - lo) / w)).astype(int)
        expected = np.bincount(bins, minlength=100)
        assert [hist[name][b] for b in range(100)] == list(expected), name
