"""Decoding, validation and profiling of raw transaction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions.records import decode_messages_frame
from txscore.operators.ordered import prefix_max_before

DECODED_COLUMNS = ("msg_id", "transaction_id", "amount", "event_time", "received_at")

# Validation checks in the order they are applied; the first that fails
# names the reason a message is quarantined.
CHECK_ORDER = ("not_json", "missing_id", "bad_amount", "bad_time")


def raw_text(value):
    """The body as text; invalid UTF-8 bytes become replacement characters."""
    return F.make_valid_utf8(value.cast("string"))


def decode_with_checks(raw: DataFrame) -> DataFrame:
    """Decode every record and add ``reason``: the first failed check or null.

    One row per distinct ``msg_id``: a record landed twice is kept once
    (copies are identical, so any copy will do).
    """
    decoded = decode_messages_frame(raw, "value", ("msg_id", "received_at", "value"))
    reason = (
        F.when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    return decoded.select(
        "msg_id", "transaction_id", "amount", "event_time", "received_at", reason.alias("reason"), "value"
    )


def decode_messages(raw: DataFrame) -> DataFrame:
    """Typed transactions, one row per distinct ``msg_id``."""
    decoded = decode_messages_frame(raw, "value", ("msg_id", "received_at")).select(*DECODED_COLUMNS)
    # Copies of a record are equal in every column, so a distinct over the
    # decoded columns is one row per msg_id. Grouping on all columns keeps
    # the aggregate hash-based (no sort), and plans that read the decoded
    # rows twice (events and their window statistics) reuse one exchange.
    return decoded.distinct()


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Decoded rows that pass every check (id, amount and time present).

    On decoded rows the checks reduce to non-null fields: a body that is not
    a JSON object decodes to null fields and fails ``missing_id`` first.
    """
    return decoded.where(
        F.col("transaction_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("event_time").isNotNull()
    )


# Lag bands from event time to arrival, as (name, lower bound in seconds);
# each band runs up to the next band's lower bound.
LAG_BANDS = (
    ("0s-10s", 0),
    ("10s-1m", 10),
    ("1m-5m", 60),
    ("5m-1h", 300),
    ("1h-1d", 3600),
    ("over_1d", 86400),
)
ALL_BANDS = ("no_time", "negative", *[name for name, _ in LAG_BANDS])


def lateness_profile(decoded: DataFrame) -> DataFrame:
    """Messages and share per lag band (``received_at - event_time``),
    every band listed, empty ones with 0."""
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    band = F.when(F.col("event_time").isNull(), F.lit("no_time")).when(lag < 0, F.lit("negative"))
    for (name, lower), nxt in zip(LAG_BANDS, [*[lo for _, lo in LAG_BANDS[1:]], None]):
        band = band.when(lag < F.lit(nxt), F.lit(name)) if nxt is not None else band.otherwise(F.lit(name))
    counts = decoded.select(band.alias("band")).groupBy("band").agg(F.count(F.lit(1)).alias("messages"))
    spark = decoded.sparkSession
    bands = spark.createDataFrame([(b,) for b in ALL_BANDS], "band string")
    total = counts.agg(F.sum("messages").alias("_total"))
    return (
        F.broadcast(bands)
        .join(counts, on="band", how="left")
        .crossJoin(F.broadcast(total))
        .select(
            "band",
            F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce(F.try_divide(F.col("messages").cast("double"), F.col("_total")), F.lit(0.0)).alias("share"),
        )
    )


def with_arrival_watermark(timed: DataFrame, delay_seconds: int = 300) -> DataFrame:
    """Add ``watermark``, in microseconds: the largest event time of strictly
    earlier arrivals, in ``(received_at, msg_id)`` order, minus the delay. It
    is null for the first arrival."""
    timed = timed.withColumn("_t", F.unix_micros("event_time"))
    seen = prefix_max_before(timed, ["received_at", "msg_id"], "_t", "_max_before")
    return seen.withColumn("watermark", F.col("_max_before") - F.lit(delay_seconds * 1_000_000)).drop("_t", "_max_before")


def late_beyond_delay(timed: DataFrame, delay_seconds: int = 300, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Messages that arrive after the watermark has closed one or both of
    their windows, replaying arrivals one by one in ``(received_at, msg_id)``
    order.

    The watermark seen by a row is the largest event time of strictly
    earlier arrivals minus ``delay_seconds``; it is a prefix maximum,
    computed per range of arrivals plus the maxima of earlier ranges.
    """
    with_prev = with_arrival_watermark(timed, delay_seconds).withColumn("_t", F.unix_micros("event_time"))
    watermark = F.col("watermark")
    slide = slide_seconds * 1_000_000
    latest_start = F.floor(F.col("_t") / F.lit(slide)) * F.lit(slide)
    n_windows = size_seconds // slide_seconds
    ends = [latest_start - F.lit(k * slide) + F.lit(size_seconds * 1_000_000) for k in range(n_windows)]
    missed = sum((F.when(end <= watermark, 1).otherwise(0) for end in ends), F.lit(0))
    return (
        with_prev.where(watermark.isNotNull())
        .withColumn("windows_missed", missed.cast("int"))
        .where(F.col("windows_missed") > 0)
        .select(
            "msg_id",
            "transaction_id",
            "event_time",
            "received_at",
            "windows_missed",
            ((watermark + F.lit(delay_seconds * 1_000_000) - F.col("_t")) / F.lit(1_000_000.0)).alias("behind_seconds"),
        )
    )


def merge_replays(valid: DataFrame) -> DataFrame:
    """One row per (transaction_id, amount, event_time) group of re-sent
    copies: the first arrival by ``(received_at, msg_id)`` and the number of
    copies. ``min_by`` and ``count`` merge per task, so a hot group is
    pre-aggregated before the shuffle."""
    first = F.min_by(F.struct("received_at", "msg_id"), F.struct("received_at", "msg_id"))
    return valid.groupBy("transaction_id", "amount", "event_time").agg(
        # input rows are distinct records, so a plain count is the number
        # of distinct msg_ids and stays a mergeable partial aggregate
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        "transaction_id",
        "amount",
        "event_time",
        F.col("_first.msg_id").alias("first_msg_id"),
        F.col("_first.received_at").alias("first_received_at"),
        "copies",
    )


def busiest_seconds(timed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` event-time seconds with the most messages, ranked by
    rows (ties to the earlier second), with their share of timed rows."""
    per_second = timed.groupBy(F.date_trunc("second", "event_time").alias("second")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = per_second.agg(F.sum("rows").alias("_total"))
    top_rows = per_second.orderBy(F.col("rows").desc(), F.col("second").asc()).limit(top)
    from pyspark.sql import Window

    rank = Window.orderBy(F.col("rows").desc(), F.col("second").asc())
    return top_rows.crossJoin(F.broadcast(total)).select(
        F.row_number().over(rank).cast("int").alias("rank"),
        "second",
        "rows",
        (F.col("rows") / F.col("_total")).alias("share"),
    )


def field_null_counts(decoded: DataFrame, fields: tuple[str, ...] = ("transaction_id", "amount", "event_time")) -> DataFrame:
    """Nulls and rows per decoded field."""
    wide = decoded.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_n{i}").alias("nulls"), F.col("_rows").alias("rows")) for i, f in enumerate(fields)])
        ).alias("r")
    ).select("r.field", "r.nulls", "r.rows")
