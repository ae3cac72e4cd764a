import datetime as dt

from pyspark.sql import functions as F

from txscore.functions import records
from txscore.operators import messages as msg
from txscore.operators.injection import inject_anomalies


def test_transaction_ids_are_padded_never_cut(spark):
    df = spark.createDataFrame([(1,), (123456,), (1234567,)], "seq long")
    got = [r[0] for r in df.select(records.transaction_id_for(F.col("seq"))).collect()]
    assert got == ["win_000001", "win_123456", "win_1234567"]


def test_published_body_decodes_back(spark):
    ts = dt.datetime(2024, 3, 1, 12, 0, 5, 700000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, 12.345, ts)], "seq long, amount double, sent_at timestamp")
    tid = records.transaction_id_for(F.col("seq"))
    amount = records.round_half_away(F.col("amount"), 2)
    text = records.iso_seconds_utc(F.col("sent_at"))
    out = df.select(tid.alias("t"), amount.alias("a"), text.alias("s"), records.encode_body(tid, amount, text).alias("value"))
    row = out.first()
    assert row.s == "2024-03-01T12:00:05Z" and row.a == 12.35
    decoded = msg.decode_messages(out.select(F.lit(1).cast("long").alias("msg_id"), F.lit(None).cast("timestamp").alias("received_at"), "value")).first()
    assert (decoded.transaction_id, decoded.amount) == ("win_000007", 12.35)
    assert decoded.event_time.replace(tzinfo=None) == dt.datetime(2024, 3, 1, 12, 0, 5)


def test_injection_is_repeatable_and_near_its_rates(spark):
    n = 20000
    df = spark.range(n).withColumnRenamed("id", "msg_id")
    a = inject_anomalies(df, "msg_id", 42)
    b = inject_anomalies(df.repartition(5), "msg_id", 42)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(
        F.avg("injected").alias("rate"),
        F.avg((F.col("band") == "high").cast("int")).alias("high"),
        F.min(F.when(F.col("band") == "normal", F.col("injected_amount"))).alias("nmin"),
        F.max(F.when(F.col("band") == "high", F.col("injected_amount"))).alias("hmax"),
        F.min(F.when(F.col("band") == "low", F.col("injected_amount"))).alias("lmin"),
    ).first()
    assert abs(stats.rate - 0.15) <= 4 * (0.1275 / n) ** 0.5
    assert abs(stats.high - 0.075) <= 4 * (0.075 * 0.925 / n) ** 0.5
    assert stats.nmin >= 20 and stats.hmax <= 1000 and stats.lmin >= 0.01
