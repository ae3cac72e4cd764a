"""Message bodies, streams and splits at the edges. All bodies are made up for the test."""

import shutil

import pytest
from pyspark.sql import functions as F

from txscore.functions.records import decode_messages_frame
from txscore.operators.features import TIMES
from txscore.plans import streams
from txscore.streaming import monitor

GOOD = '{"transaction_id": "a", "amount": 1.5, "timestamp": "2024-03-01T00:00:00Z"}'


@pytest.mark.parametrize(
    "body, good",
    [
        (GOOD, True),
        ("\n\t" + GOOD + "\r\n", True),
        (GOOD + " x", False),
        (GOOD + GOOD, False),
        (GOOD + "] x", False),
        (GOOD + "] x}", False),
        (GOOD + ', "more": {}', False),
        (GOOD.replace('"', "'"), False),
        ("[" + GOOD + "]", False),
        (GOOD.replace("1.5", '{"a": [{"b": 1} ]}'), True),
    ],
)
def test_body_is_one_object(spark, body, good):
    row = decode_messages_frame(spark.createDataFrame([(bytearray(body.encode()),)], "value binary")).first()
    assert row.is_object == good
    assert (row.transaction_id == "a") == good


def test_stream_reads_a_folder_of_part_files(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/tx_messages.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "parts" / "tx_messages.parquet"))
    (tmp_path / "one").mkdir()
    shutil.copy(f"{small_dir}/tx_messages.parquet", tmp_path / "one" / "tx_messages.parquet")
    rows = [streams.decode_transaction_stream(spark, str(tmp_path / d)) for d in ("one", "parts")]
    assert rows[0].count() == rows[1].count() == table.select("msg_id").distinct().count()
    assert rows[0].exceptAll(rows[1]).isEmpty()


def test_records_hours_out_of_order_are_landed_once(spark, tmp_path):
    source = "msg_id bigint, received_at timestamp"
    land = lambda: monitor.start_feed(
        monitor.land_decoded(spark.readStream.schema(source).parquet(str(tmp_path / "in"))), "landed", str(tmp_path / "out"), str(tmp_path / "state"), every=None
    ).awaitTermination()
    for first, hour in ((0, 9), (5, 3)):
        rows = spark.range(first, first + 10).select(F.col("id").alias("msg_id"), F.expr(f"make_timestamp(2024, 3, 1, {hour}, 0, 0)").alias("received_at"))
        rows.write.mode("append").parquet(str(tmp_path / "in"))
        land()
    assert sorted(r.msg_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(15))


def test_split_quota_of_many_rows(spark):
    n, t = 50_000_000_000, 10_000_000_000
    row = spark.range(1).select(F.lit(t).alias("_t"), F.lit(n - 1).alias("_nc"), F.lit(n).alias("_n"))
    row = row.select(F.expr(f"({TIMES}) div _n").alias("q"), F.expr(f"pmod({TIMES}, _n)").alias("r")).first()
    assert (int(row.q), int(row.r)) == divmod(t * (n - 1), n)
