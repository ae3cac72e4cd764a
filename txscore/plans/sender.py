"""Jobs over the producer's log (``sender_log``): published messages,
reconciliation with what arrived, injected-anomaly totals and the quality
of window alerts against the injected labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.functions.records import encode_body, iso_seconds_utc, round_half_away, transaction_id_for
from txscore.operators import metrics, profiling
from txscore.operators import windows as win
from txscore.plans import transactions as tx
from txscore.session import cut_lineage, run_folder
from txscore.sources.messages import publish_messages
from txscore.sources.tables import read_table


def sender_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``seq``; a line logged twice counts once."""
    return read_table(spark, data_dir, "sender_log").dropDuplicates(["seq"])


def published_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = sender_lines(spark, data_dir)
    tid = transaction_id_for(F.col("seq"))
    amount = round_half_away(F.col("amount"), 2)
    ts = iso_seconds_utc(F.col("sent_at"))
    return lines.select(
        "seq",
        tid.alias("transaction_id"),
        amount.alias("amount"),
        ts.alias("timestamp"),
        encode_body(tid, amount, ts).alias("value"),
    )


def publish_sender_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each generated transaction as the JSON message the producer sends.

    The values are also published, unkeyed, to a folder sink (the offline
    stand-in for the transactions topic).
    """
    out = published_transactions(spark, data_dir)
    publish_messages(out.select("value"), run_folder(spark, "published"))
    return out


def reconcile_sent_and_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per generated transaction: messages received, valid and with the
    same amount. Messages are aggregated by id before the join, so a
    recurring id costs one row per task, not one task."""
    sent = sender_lines(spark, data_dir).select(
        "transaction_id", F.col("amount").alias("sent_amount"), "status"
    ).dropDuplicates(["transaction_id"])
    decoded = tx.decode_transaction_messages(spark, data_dir).where(F.col("transaction_id").isNotNull())
    valid = F.col("amount").isNotNull() & F.col("event_time").isNotNull()
    # Pre-aggregate messages per (id, amount, validity): a recurring id such
    # as a smoke-test message becomes a handful of rows before the join.
    received = decoded.groupBy("transaction_id", "amount", valid.alias("_valid")).agg(F.count(F.lit(1)).alias("_n"))
    joined = sent.join(received, on="transaction_id", how="left")
    return joined.groupBy("transaction_id", "sent_amount", "status").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("received"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(
            F.sum(F.when(F.col("_valid") & (F.col("amount") == F.col("sent_amount")), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("same_amount"),
    )


def sender_anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated transactions, injected anomalies and their percentage."""
    lines = sender_lines(spark, data_dir).select((F.col("status") == "anomaly").alias("flag"))
    return profiling.flag_totals(lines, "flag")


def sender_running_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running anomaly percentage in generation order."""
    lines = sender_lines(spark, data_dir).select(
        "seq", F.when(F.col("status") == "anomaly", 1).otherwise(0).alias("is_anomaly")
    )
    return metrics.running_rate(lines, "seq", "is_anomaly").select("seq", "is_anomaly", "running_pct")


def _alert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled item per generated transaction with its alert flag."""
    items = sender_lines(spark, data_dir).select(
        "transaction_id", F.when(F.col("status") == "anomaly", 1).otherwise(0).alias("label")
    ).dropDuplicates(["transaction_id"])
    flagged = (
        tx.score_transactions_batch(spark, data_dir)
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.when(F.col("is_anomaly") == 1.0, 1).otherwise(0)).alias("_alert"))
    )
    return items.join(flagged, on="transaction_id", how="left").select(
        "transaction_id", "label", F.coalesce(F.col("_alert"), F.lit(0)).alias("prediction")
    )


def alert_quality_vs_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of alerts against injected labels."""
    return metrics.report(_alert_items(spark, data_dir), "label", "prediction")


def alert_overall_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and averages of the alert-versus-label report."""
    return metrics.overall_metrics(metrics.class_metrics(_alert_items(spark, data_dir), "label", "prediction"))


WINDOW_SIZES = {"1 minute": "30 seconds", "1 hour": "30 minutes", "1 day": "12 hours"}


def alert_recall_by_window_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected high amounts (500 to 1000) that alert in windows of a minute, an hour and a day.

    The messages are decoded once for all sizes. Only alerts, a small share of
    the scored rows, are joined with the log.
    """
    high = (F.col("status") == "anomaly") & F.col("amount").between(500, 1000)
    injected = read_table(spark, data_dir, "sender_log").where(high).select("transaction_id").distinct()
    events = cut_lineage(tx.timed_transactions(spark, data_dir).select("msg_id", "transaction_id", "amount", "event_time"))
    alerts = [
        win.alerts(win.score_transactions(events, size, slide)).select(F.lit(size).alias("window_size"), "transaction_id")
        for size, slide in WINDOW_SIZES.items()
    ]
    caught = reduce(DataFrame.unionByName, alerts).distinct().join(injected, "transaction_id", "left_semi")
    flagged = caught.groupBy("window_size").agg(F.count(F.lit(1)).alias("flagged"))
    sizes = spark.createDataFrame([(size,) for size in WINDOW_SIZES], "window_size string")
    total = injected.agg(F.count(F.lit(1)).alias("injected"))
    return sizes.crossJoin(total).join(flagged, "window_size", "left").select(
        "window_size",
        "injected",
        F.coalesce("flagged", F.lit(0)).alias("flagged"),
        F.coalesce(F.try_divide("flagged", "injected"), F.lit(0.0)).alias("recall"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their
# names) stating what the sender totals and running rate return; the tests
# compare the Spark jobs with it.
SENDER_ANOMALY_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT seq, status FROM sender_log)
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'anomaly') AS anomalies,
       100.0::DOUBLE * count(*) FILTER (WHERE status = 'anomaly') / greatest(count(*), 1) AS anomaly_pct
FROM s
"""

SENDER_RUNNING_ANOMALY_RATE_SQL = """
WITH s AS (SELECT DISTINCT seq, CASE WHEN status = 'anomaly' THEN 1 ELSE 0 END AS is_anomaly FROM sender_log)
SELECT seq, is_anomaly::INTEGER AS is_anomaly,
       100.0::DOUBLE * sum(is_anomaly) OVER w / count(*) OVER w AS running_pct
FROM s
WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
