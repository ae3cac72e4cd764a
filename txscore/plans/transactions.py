"""Jobs over the raw transaction messages (``tx_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import messages as msg
from txscore.operators import profiling
from txscore.operators import windows as win
from txscore.session import cut_lineage, run_folder
from txscore.sources.tables import read_table

RAW_COLUMNS = ("msg_id", "received_at", "value")


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_messages").select(*RAW_COLUMNS)


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded to ``msg_id, transaction_id, amount,
    event_time, received_at``, one row per distinct record."""
    return msg.decode_messages(raw_messages(spark, data_dir))


def timed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages that carry an event time."""
    return decode_transaction_messages(spark, data_dir).where(F.col("event_time").isNotNull())


def score_transactions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed transaction scored in both one-minute windows (30 s slide)."""
    return win.score_transactions(timed_transactions(spark, data_dir), "1 minute", "30 seconds")


def transaction_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows with an absolute z-score above 3."""
    return win.alerts(score_transactions_batch(spark, data_dir))


def hourly_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in one-hour windows sliding by 30 minutes."""
    scored = win.score_transactions(timed_transactions(spark, data_dir), "1 hour", "30 minutes")
    return win.alerts(scored)


def daily_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in one-day windows sliding by 12 hours."""
    scored = win.score_transactions(timed_transactions(spark, data_dir), "1 day", "12 hours")
    return win.alerts(scored)


def tumbling_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts in non-overlapping one-minute windows."""
    scored = win.score_transactions(timed_transactions(spark, data_dir), "1 minute", "1 minute")
    return win.alerts(scored)


def window_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null amounts, mean and deviation per one-minute window."""
    events = timed_transactions(spark, data_dir).select("amount", "event_time")
    windowed = win.sliding_windows(events, "event_time", "1 minute", "30 seconds")
    return win.window_stats(windowed).select(
        "window", "rows", "amounts", "mean_amount", "std_amount", "std_amount_safe"
    )


def alert_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows, alerts and alert percentage per one-minute window."""
    return win.window_alert_counts(score_transactions_batch(spark, data_dir))


def double_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that alert in both one-minute windows holding them."""
    return win.double_window_alerts(score_transactions_batch(spark, data_dir))


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total scored rows, flagged rows and their percentage."""
    scored = score_transactions_batch(spark, data_dir)
    return profiling.flag_totals(scored.select((F.col("is_anomaly") == 1.0).alias("flag")), "flag")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be scored, with the first failed check.

    Each record is decoded and checked once; passing rows are written to a
    decoded table and failing rows to a quarantine table (both below the
    run folder), and the quarantine table is returned.
    """
    root = run_folder(spark, "quarantine_bad_messages")
    checked = msg.decode_with_checks(raw_messages(spark, data_dir))
    routed = checked.select(
        *msg.DECODED_COLUMNS,
        "reason",
        F.when(F.col("reason").isNotNull(), msg.raw_text(F.col("value"))).alias("raw"),
        F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantine")).alias("table"),
    )
    # Copies go once only failing rows still carry their text.
    routed = routed.dropDuplicates(["msg_id"])
    # one pass writes both tables: <root>/table=decoded and table=quarantine
    routed.write.mode("overwrite").partitionBy("table").parquet(root)
    written = spark.read.schema(routed.schema).parquet(root)
    return written.where(F.col("table") == "quarantine").select("msg_id", "received_at", "reason", "raw")


def preview_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five decoded messages with the smallest record ids."""
    raw = raw_messages(spark, data_dir)
    first = profiling.preview(raw.select("msg_id").distinct(), "msg_id", 5).select(F.col("msg_id").alias("first_id"))
    raw = raw.join(F.broadcast(first), F.col("msg_id").eqNullSafe(F.col("first_id")), "left_semi")
    return profiling.preview(msg.decode_messages(raw), "msg_id", 5)


def busiest_event_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten event-time seconds with the most messages."""
    return msg.busiest_seconds(timed_transactions(spark, data_dir).select("event_time"), 10)


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per lag band from event time to arrival."""
    return msg.lateness_profile(decode_transaction_messages(spark, data_dir).select("event_time", "received_at"))


def late_messages_beyond_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving after a 5-minute watermark closed their windows."""
    timed = timed_transactions(spark, data_dir).select("msg_id", "transaction_id", "event_time", "received_at")
    return msg.late_beyond_delay(timed, 300, 60, 30)


def correct_alerts_after_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that messages beyond the 5-minute watermark add to the live feed or withdraw from it."""
    timed = timed_transactions(spark, data_dir).select("msg_id", "transaction_id", "amount", "event_time", "received_at")
    changes = win.late_corrections(msg.with_arrival_watermark(timed, 300))
    return changes.select("msg_id", "transaction_id", "window", "live_z", "final_z", "change")


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent copies of one valid transaction merged, first arrival kept."""
    return msg.merge_replays(msg.valid_messages(decode_transaction_messages(spark, data_dir)))


def message_field_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per decoded field."""
    return msg.field_null_counts(decode_transaction_messages(spark, data_dir))


def describe_message_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of amounts.

    The amounts are saved first, so that messages are decoded once for all passes.
    """
    amounts = cut_lineage(decode_transaction_messages(spark, data_dir).select("amount"))
    return profiling.describe_numeric(amounts, ["amount"]).drop("column")


def message_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of decoded amounts."""
    amounts = decode_transaction_messages(spark, data_dir).select("amount")
    return profiling.histogram(amounts, ["amount"], 100).drop("column")


def inject_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A labelled synthetic amount for every decoded message, by seed and id."""
    from txscore.operators.injection import inject_anomalies

    ids = decode_transaction_messages(spark, data_dir).select("msg_id")
    return inject_anomalies(ids, "msg_id", 42).select("msg_id", "injected", "injected_amount")


def injected_alert_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of injected high, low and normal amounts flagged by window
    z-scores, when each message's amount is replaced by its injected one."""
    from txscore.operators.injection import inject_anomalies

    timed = inject_anomalies(timed_transactions(spark, data_dir), "msg_id", 42)
    events = timed.select("msg_id", "transaction_id", F.col("injected_amount").alias("amount"), "event_time")
    scored = win.score_transactions(events, "1 minute", "30 seconds")
    per_message = scored.groupBy("msg_id").agg(F.max("is_anomaly").alias("_flag"))
    bands = timed.select("msg_id", "band").join(per_message, on="msg_id", how="left")
    return bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_flag") == 1.0).alias("flagged"),
    ).withColumn("rate", F.col("flagged") / F.col("messages"))


def hourly_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows, alert rows and alert percentage per event-time hour of
    the one-minute window scores: a monitoring view that shows when alert
    rates jump (a burst of anomalies, or a stuck clock inflating a window)."""
    scored = score_transactions_batch(spark, data_dir)
    return (
        scored.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("scored_rows"),
            F.count_if(F.col("is_anomaly") == 1.0).alias("alert_rows"),
        )
        .withColumn("alert_pct", F.lit(100.0) * F.col("alert_rows") / F.col("scored_rows"))
    )
