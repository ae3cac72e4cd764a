"""Sliding event-time windows and z-score scoring of transactions.

The batch plan for scoring is::

    events --(window: Expand to size/slide rows)--> windowed
    windowed --groupBy(window) partial+final aggregate--> stats
    windowed JOIN stats ON window --> z-score, flag

Scale notes:

* The aggregate is mergeable (count, mean, sample deviation), so each task
  pre-aggregates before the shuffle; a window that holds a third of all rows
  costs one partial row per task, not one task for the whole window.
* ``stats`` has one row per window, far fewer than events. Adaptive
  execution measures it after its shuffle stage and broadcasts it only when
  it is under the broadcast threshold; otherwise the sort-merge join stays
  and the skew-join rule splits a hot window's partition across tasks.
  ``salts`` adds an explicit salted join for plans where adaptive
  execution does not apply (streams).
* No ``Window.partitionBy(window)`` and no ``collect_list`` per window:
  either would put a whole window into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions.zscore import (
    ANOMALY_THRESHOLD,
    STD_FLOOR,
    abs_zscore,
    flag_anomalies,
    floor_stddev,
)

SCORED_COLUMNS = (
    "msg_id",
    "transaction_id",
    "amount",
    "timestamp",
    "window",
    "mean_amount",
    "std_amount_safe",
    "z_score",
    "is_anomaly",
)
ALERT_COLUMNS = ("msg_id", "transaction_id", "amount", "z_score", "window")


# Join partitions that the events of one busy window are spread over.
SALTS = 16


def sliding_windows(
    df: DataFrame, time: str, size: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """Add ``window``: one row per window ``[start, start + size)`` holding
    ``time``, aligned to 1970-01-01 UTC. Rows with a null time are dropped.
    Equal size and slide give tumbling windows (one row per event)."""
    return df.where(F.col(time).isNotNull()).withColumn(
        "window", F.window(F.col(time), size, slide)
    )


def window_stats(windowed: DataFrame, value: str = "amount", floor: float = STD_FLOOR) -> DataFrame:
    """Per window: row count, non-null count, mean and sample deviation."""
    return windowed.groupBy("window").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("amounts"),
        F.avg(value).alias("mean_amount"),
        F.stddev_samp(value).alias("std_amount"),
    ).withColumn("std_amount_safe", floor_stddev(F.col("std_amount"), floor))


def attach_window_stats(windowed: DataFrame, stats: DataFrame, salts: int = SALTS) -> DataFrame:
    """Inner equi-join of windowed events to their window's statistics.

    With ``salts > 1`` each event gets a salt from a hash of its key columns
    and each statistics row is repeated once per salt, so one window's events
    spread over ``salts`` join partitions. Without salts the statistics are
    hashed and no event is sorted; adaptive execution then splits busy windows.
    """
    if salts <= 1:
        return windowed.join(stats.hint("shuffle_hash"), on="window", how="inner")
    salted_events = windowed.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in windowed.columns if c != "window"]), F.lit(salts))
    )
    salted_stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_events.join(salted_stats, on=["window", "_salt"], how="inner").drop("_salt")


def score_windowed(
    joined: DataFrame,
    value: str = "amount",
    threshold: float = ANOMALY_THRESHOLD,
    floor: float = STD_FLOOR,
) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly`` to rows carrying their window stats."""
    z = abs_zscore(F.col(value), F.col("mean_amount"), F.col("std_amount"), floor)
    return joined.withColumn("z_score", z).withColumn("is_anomaly", flag_anomalies(F.col("z_score"), threshold))


def score_transactions(
    events: DataFrame,
    size: str = "1 minute",
    slide: str = "30 seconds",
    threshold: float = ANOMALY_THRESHOLD,
    floor: float = STD_FLOOR,
    salts: int = SALTS,
) -> DataFrame:
    """Score each timed transaction in every window that contains it.

    ``events`` has ``msg_id, transaction_id, amount, event_time``. The output
    has one row per (event, window) with ``SCORED_COLUMNS``; an event is part
    of its own window's baseline, and transactions with equal ids stay
    separate.
    """
    return score_windows(sliding_windows(events, "event_time", size, slide), threshold, floor, salts)


def score_windows(
    windowed: DataFrame, threshold: float = ANOMALY_THRESHOLD, floor: float = STD_FLOOR, salts: int = SALTS
) -> DataFrame:
    """Scored rows (``SCORED_COLUMNS``) of whole windows of events."""
    windowed = windowed.select("msg_id", "transaction_id", "amount", F.col("event_time").alias("timestamp"), "window")
    stats = window_stats(windowed, "amount", floor).select("window", "mean_amount", "std_amount", "std_amount_safe")
    joined = attach_window_stats(windowed, stats, salts)
    return score_windowed(joined, "amount", threshold, floor).select(*SCORED_COLUMNS)


def alerts(scored: DataFrame) -> DataFrame:
    """Flagged rows as ``msg_id, transaction_id, amount, z_score, window``."""
    return scored.where(F.col("is_anomaly") == F.lit(1.0)).select(*ALERT_COLUMNS)


def window_alert_counts(scored: DataFrame) -> DataFrame:
    """Scored rows, alerts and alert percentage per window."""
    return scored.groupBy("window").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_anomaly") == 1.0).alias("alerts"),
    ).withColumn("alert_pct", F.lit(100.0) * F.col("alerts") / F.col("rows"))


def double_window_alerts(scored: DataFrame, windows: int = 2) -> DataFrame:
    """Events that alert in all ``windows`` windows holding them, with the smaller and larger z.

    Only alerts, a small share of all rows, are grouped by ``msg_id``.
    """
    return (
        scored.where(F.col("is_anomaly") == 1.0)
        .groupBy("msg_id")
        .agg(
            F.first("transaction_id").alias("transaction_id"),
            F.first("amount").alias("amount"),
            F.first("timestamp").alias("timestamp"),
            F.count(F.lit(1)).alias("_alerts"),
            F.min("z_score").alias("min_z"),
            F.max("z_score").alias("max_z"),
        )
        .where(F.col("_alerts") >= windows)
        .drop("_alerts")
    )


def late_corrections(events: DataFrame, size: str = "1 minute", slide: str = "30 seconds") -> DataFrame:
    """What late messages change about the alerts of a live feed.

    ``events`` has ``msg_id, transaction_id, amount, event_time, watermark``.
    A live feed leaves an event out of each window that the watermark had closed
    when it arrived. Each (event, window) is scored with and without those, and
    returned where only one of the two scores alerts: ``added`` alerts need the
    late events, ``withdrawn`` ones don't survive them.

    Windows without late events can't change, so only the others are joined.
    """
    late = F.coalesce(F.unix_micros("window.end") <= F.col("watermark"), F.lit(False))
    columns = ["msg_id", "transaction_id", "amount", "event_time", "watermark"]
    windowed = sliding_windows(events.select(columns), "event_time", size, slide).withColumn("late", late).drop("event_time", "watermark")
    in_time = F.when(~F.col("late"), F.col("amount"))
    stats = windowed.groupBy("window").agg(
        F.avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("std"),
        F.avg(in_time).alias("live_mean"),
        F.stddev_samp(in_time).alias("live_std"),
        F.count_if("late").alias("late_rows"),
    )
    changed = stats.where(F.col("late_rows") > 0).drop("late_rows")
    scored = attach_window_stats(windowed, changed).select(
        "msg_id",
        "transaction_id",
        "window",
        abs_zscore(in_time, F.col("live_mean"), F.col("live_std")).alias("live_z"),
        abs_zscore(F.col("amount"), F.col("mean"), F.col("std")).alias("final_z"),
    )
    live, final = flag_anomalies(F.col("live_z")), flag_anomalies(F.col("final_z"))
    return scored.where(live != final).withColumn("change", F.when(final == 1.0, "added").otherwise("withdrawn"))
