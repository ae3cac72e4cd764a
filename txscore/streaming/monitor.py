"""The live monitor: decode the message stream, score each transaction in
its closed sliding windows, and publish scored rows and alerts as two
named feeds with their own triggers and checkpoints.

The feeds write tables, and keep the rows of open windows in files
(``triggers.close_windows``). For other sinks, ``score_stream`` gives the scored
rows as one streaming DataFrame. It looks every row up in the state store
several times, which limits the rows that its open windows may hold.

Plan of that stream (append mode)::

    raw --decode--> events --watermark(event_time, delay)
        --drop copies of a msg_id within the watermark-->
    windowed --groupBy(window)--> stats          (state: one row per open window)
    windowed JOIN stats ON window, salt       (state: rows of open windows)

A window's statistics are emitted once the watermark passes its end, and
its rows are joined then; both states are evicted by the watermark, so state
stays bounded by the rows of open windows. The join carries the event time
as microseconds, because a join input may hold only one event-time column.
Each event gets a salt from a hash of its id and every statistics row is
repeated once per salt, so one busy window spreads over ``salts`` join
partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.functions.records import decode_messages_frame
from txscore.functions.zscore import ANOMALY_THRESHOLD, STD_FLOOR
from txscore.operators.windows import ALERT_COLUMNS, SCORED_COLUMNS, score_windowed, score_windows, window_stats
from txscore.streaming.triggers import close_windows, start_loads

DEFAULT_DELAY = "5 minutes"
SCORED_SCHEMA = (
    "msg_id bigint, transaction_id string, amount double, timestamp timestamp, window struct<start: timestamp, end: timestamp>, "
    "mean_amount double, std_amount_safe double, z_score double, is_anomaly double"
)

# Parts that a busy window is spread over, and state partitions of a feed.
# Stored state depends on both, so they don't follow the cluster's size: a feed
# may restart on any number of cores. To change either, start a new checkpoint.
SALTS = 16
STATE_PARTITIONS = 16


def decode_stream(raw: DataFrame) -> DataFrame:
    """Decoded rows ``msg_id, transaction_id, amount, event_time, received_at``."""
    return decode_messages_frame(raw, "value", ("msg_id", "received_at")).select(
        "msg_id", "transaction_id", "amount", "event_time", "received_at"
    )


def land_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded rows with copies of a record (same ``msg_id``) dropped, also
    when they arrive in different triggers or after a restart, however late.

    The state keeps every id, on disk in RocksDB, so that no record is lost
    for arriving out of order.
    """
    return decoded.dropDuplicates(["msg_id"])


def with_lateness(df: DataFrame, time: str = "event_time", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Set the event-time watermark: it closes windows, bounds state and
    drops rows that arrive after their window closed."""
    return df.withWatermark(time, delay)


def windowed_events(decoded: DataFrame, size: str, slide: str, delay: str) -> DataFrame:
    """Each timed event once per window holding it.

    Copies of a record are dropped per (msg_id, window): the window carries
    the watermark, so a row that is too late for one of its windows is
    left out of that window only, and the copy-tracking state of a window is
    evicted when the window closes.
    """
    timed = with_lateness(decoded.where(F.col("event_time").isNotNull()), "event_time", delay)
    windowed = timed.select(
        "msg_id",
        "transaction_id",
        "amount",
        # a stream may carry one event-time column only: the window
        F.unix_micros("event_time").alias("_event_us"),
        F.window("event_time", size, slide).alias("window"),
    )
    return windowed.dropDuplicates(["msg_id", "window"])


def score_stream(
    decoded: DataFrame,
    size: str = "1 minute",
    slide: str = "30 seconds",
    delay: str = DEFAULT_DELAY,
    threshold: float = ANOMALY_THRESHOLD,
    floor: float = STD_FLOOR,
    salts: int = SALTS,
) -> DataFrame:
    """Scored rows (``SCORED_COLUMNS``) per closed window, in append mode.

    A window holding a large share of the traffic is spread over ``salts``
    join partitions. A restart needs the same number as the first run of its
    checkpoint.
    """
    windowed = windowed_events(decoded, size, slide, delay)
    events = windowed.select(
        "msg_id",
        "transaction_id",
        "amount",
        "_event_us",
        "window",
        F.pmod(F.xxhash64("msg_id"), F.lit(salts)).alias("_salt"),
    )
    stats = (
        window_stats(windowed, "amount", floor)
        .select("window", "mean_amount", "std_amount", "std_amount_safe")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    )
    joined = events.join(stats, on=["window", "_salt"], how="inner")
    scored = score_windowed(joined, "amount", threshold, floor)
    return scored.withColumn("timestamp", F.timestamp_micros("_event_us")).select(*SCORED_COLUMNS)


def alert_rows(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_anomaly") == F.lit(1.0)).select(*ALERT_COLUMNS)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilled to local
    disk and snapshotted to the checkpoint) unless a provider was chosen.

    The window-statistics and join states hold every row of the open
    windows; a busy window can hold far more than a heap-backed store
    should keep in memory.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        # commit only the changes of each batch, not a full snapshot
        spark.conf.set(CHANGELOG_KEY, "true")


def _trigger(writer, every: str | None):
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def start_feed(df: DataFrame, name: str, sink: str, checkpoint: str, every: str | None = "10 seconds",
               fmt: str = "parquet", partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Append a feed to a sink under its own query name and checkpoint.

    ``every=None`` processes what is available and stops (a replay);
    otherwise the feed runs on a processing-time trigger until stopped.
    File sinks record committed batches in the checkpoint and the sink log,
    so a restart neither repeats nor loses rows.
    """
    use_rocksdb_state(df.sparkSession)
    writer = df.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    writer = _trigger(writer, every)
    spark = df.sparkSession
    # A stream fixes its shuffle partitions (and so its state partitions) in
    # the checkpoint when it first starts; start it with the feed's count
    # and give the session its own setting back.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        if fmt == "console":
            return writer.format("console").option("truncate", False).option("numRows", 20).start()
        return writer.format(fmt).start(sink)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_monitor(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    scored_every: str | None = "10 seconds",
    alerts_every: str | None = "5 seconds",
    salts: int = 1,
) -> dict[str, StreamingQuery]:
    """Start the scored feed over a message stream, and the alert feed that follows its table.

    Each feed has a name, a trigger, a sink folder and a checkpoint below
    ``root``; both keep running until stopped. With ``None`` as its trigger a
    feed takes the available input and stops, and the alerts start once the
    scored feed is done. Messages are decoded and scored once.
    """
    take = close_windows(f"{root}/scored", f"{root}/open", lambda windowed: score_windows(windowed, salts=salts))
    feeds = {"scored": start_loads(raw, "all_transactions", f"{root}/checkpoints/scored", take, scored_every)}
    if scored_every is None:
        feeds["scored"].awaitTermination()
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/scored")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    table = spark.readStream.schema(SCORED_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/scored")
    feeds["alerts"] = start_feed(alert_rows(table), "anomalies_only", f"{root}/alerts", f"{root}/checkpoints/alerts", alerts_every)
    return feeds
