"""Statistics that are kept up to date load by load.

Every load adds rows to a stored table and reads that table, but never the
messages of earlier loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.operators.windows import sliding_windows
from txscore.sources.loads import read_loads, write_load

WINDOW_STATS = (
    "load_day date, window struct<start: timestamp, end: timestamp>, added bigint, rows bigint, amounts bigint, mean_amount double, squares double"
)


def refresh_window_stats(events: DataFrame, table: str, number: int, size: str = "1 minute", slide: str = "30 seconds") -> None:
    """Bring the decoded ``events(event_time, amount, load_day)`` of one load into the stored window statistics.

    Each window that the load touches gets a new row with its statistics over
    all loads so far; ``squares`` is the sum of squared deviations from the
    mean. A load that is run again changes nothing.
    """
    spark = events.sparkSession
    new = sliding_windows(events, "event_time", size, slide).groupBy("window").agg(
        F.max("load_day").alias("load_day"),
        F.count(F.lit(1)).alias("added"),
        F.count("amount").alias("n"),
        F.avg("amount").alias("mean"),
        (F.var_pop("amount") * F.count("amount")).alias("sq"),
    )
    stored = read_loads(spark, table, WINDOW_STATS, before=number)
    newest = F.max_by(F.struct("rows", "amounts", "mean_amount", "squares"), "load_day")
    stored = stored.groupBy("window").agg(newest.alias("old"))
    none = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind))
    had, n = none(F.col("old.amounts"), "bigint"), F.col("n")
    apart = F.col("mean") - F.col("old.mean_amount")
    both = (had > 0) & (n > 0)
    merged = new.join(stored, "window", "left").select(
        "load_day",
        "window",
        "added",
        (none(F.col("old.rows"), "bigint") + F.col("added")).alias("rows"),
        (had + n).alias("amounts"),
        F.when(both, F.col("old.mean_amount") + apart * n / (had + n)).otherwise(F.coalesce("mean", "old.mean_amount")).alias("mean_amount"),
        (none(F.col("old.squares"), "double") + none(F.col("sq"), "double") + F.when(both, apart * apart * had * n / (had + n)).otherwise(0.0)).alias("squares"),
    )
    write_load(merged, table, number)


def sample_deviation(squares: Column, n: Column) -> Column:
    """The sample deviation from the sum of squared deviations; null for fewer than two values."""
    return F.when(n >= 2, F.sqrt(squares / (n - 1)))


SKETCHES = "day date, day_amounts bigint, total_amounts bigint, sketch binary"
# Ranks are then within about 0.2 % of the rows.
SKETCH_SIZE = 2000


def add_day_sketch(events: DataFrame, table: str, number: int) -> None:
    """Store a sketch of all amounts so far, from the ``events(load_day, amount)``
    of one day and the sketch of the day before. A day without amounts adds no row."""
    spark = events.sparkSession
    day = events.where(F.col("amount").isNotNull()).groupBy(F.col("load_day").alias("day"))
    new = day.agg(F.count("amount").alias("day_amounts"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("new"))
    stored = read_loads(spark, table, SKETCHES, before=number)
    last = stored.agg(F.max("total_amounts").alias("earlier"), F.max_by("sketch", "day").alias("old"))
    merged = F.when(F.col("old").isNull(), F.col("new")).otherwise(F.kll_sketch_merge_double("old", "new"))
    total = F.col("day_amounts") + F.coalesce("earlier", F.lit(0).cast("bigint"))
    write_load(new.crossJoin(F.broadcast(last)).select("day", "day_amounts", total.alias("total_amounts"), merged.alias("sketch")), table, number)
