"""Streaming jobs over landed transaction messages.

Each job replays the landed ``tx_messages`` files as a stream (the same
``value`` column a broker topic delivers), runs the feed to completion with
an available-now trigger into a sink folder below the session's checkpoint
directory, and returns the sink's content. The live deployment runs the
same feeds with processing-time triggers on a Kafka source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import windows as win
from txscore.plans import detectors as det
from txscore.session import run_folder
from txscore.sources.messages import read_message_stream
from txscore.sources.tables import table_path
from txscore.streaming import card_feed, monitor, triggers


def landed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table as a stream, be it one file or a folder of part files."""
    return read_message_stream(spark, f"{table_path(data_dir, 'tx_messages')}*")


def _replay(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = run_folder(spark, name)
    query = monitor.start_feed(df, name, f"{root}/sink", f"{root}/checkpoint", every=None)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/sink")


def _replay_windows(spark: SparkSession, data_dir: str, name: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``finish`` makes of the windows that close while the landed messages are replayed."""
    root = run_folder(spark, name)
    take = triggers.close_windows(f"{root}/sink", f"{root}/open", finish)
    triggers.start_loads(landed_stream(spark, data_dir), name, f"{root}/checkpoint", take).awaitTermination()
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/sink")


def _scored(windowed: DataFrame) -> DataFrame:
    return win.score_windows(windowed, salts=1)


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per closed one-minute window from the message stream."""
    return _replay_windows(spark, data_dir, "score_transaction_stream", _scored)


def alert_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per closed one-minute window, as their own named feed."""
    return _replay_windows(spark, data_dir, "alert_transaction_stream", lambda windowed: win.alerts(_scored(windowed)))


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics of each one-minute window once it closes."""
    return _replay_windows(spark, data_dir, "stream_window_stats", win.window_stats)


def decode_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages landed as decoded rows, each record written once."""
    decoded = monitor.land_decoded(monitor.decode_stream(landed_stream(spark, data_dir)))
    return _replay(spark, decoded, "decode_transaction_stream")


def run_transaction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both feeds over the replayed stream; rows written per feed and window."""
    root = run_folder(spark, "run_transaction_monitor")
    queries = monitor.run_monitor(spark, landed_stream(spark, data_dir), root, None, None)
    for query in queries.values():
        query.awaitTermination()
    scored = spark.read.parquet(f"{root}/scored").select(F.lit("scored").alias("feed"), "window")
    alerts = spark.read.parquet(f"{root}/alerts").select(F.lit("alerts").alias("feed"), "window")
    return scored.unionByName(alerts).groupBy("feed", "window").agg(F.count(F.lit(1)).alias("rows"))


def score_card_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New card lines scored by both stored detectors, with cuts from the labelled history.

    The scored table is returned; flagged rows are in an alert table beside it.
    """
    scored = det.scored_card_lines(spark, data_dir, card_feed.read_line_stream(spark, f"{table_path(data_dir, 'card_csv')}*"))
    root = run_folder(spark, "score_card_lines_stream")
    monitor.start_feed(scored, "scored_cards", f"{root}/scored", f"{root}/checkpoints/scored", every=None).awaitTermination()
    alerts = card_feed.suspected_fraud(spark, f"{root}/scored")
    monitor.start_feed(alerts, "suspected_fraud", f"{root}/alerts", f"{root}/checkpoints/alerts", every=None).awaitTermination()
    return spark.read.schema(card_feed.SCORED_SCHEMA).parquet(f"{root}/scored")
