"""Transaction message bodies: decoding, event-time parsing and encoding.

A message body is UTF-8 JSON ``{"transaction_id", "amount", "timestamp"}``.
Decoding is one ``from_json`` pass with a fixed schema and no inference. It
gives the id as text, the amount as a double and the time as text, with partial
results when one field has the wrong JSON type, and tells whether the body is
one JSON object and no more.

Everything is built-in expressions evaluated in the JVM next to the scan;
no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Fields of a transaction message, as published by the producer.
MESSAGE_FIELDS = ("transaction_id", "amount", "timestamp")

TYPED_BODY = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

BODY_FIELD = T.StructType([T.StructField("body", T.StringType()), T.StructField(CORRUPT, T.StringType())])

# Raw broker records, as landed from the topic.
RAW_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# ISO-8601 date-time: date, 'T' or space, time, optional fraction, optional
# zone ('Z' or an hour offset with optional minutes).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
JSON_SPACE = " \t\n\r"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Anything that is not a full date-time gives null, independent of the
    session time zone.
    """
    with_zone = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(with_zone))


def finite_or_null(x: Column) -> Column:
    """NaN and infinite doubles become null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_body(value: Column) -> Column:
    """The typed JSON parse of a binary body, as an array of structs with the message fields.

    The JSON reader stops after the first value, so the body is read as the
    only element of an array: text after the object breaks the array.
    """
    return F.from_json(F.concat(F.lit("["), body_text(value), F.lit("]")), T.ArrayType(TYPED_BODY), _JSON_OPTIONS)


def body_text(value: Column) -> Column:
    return F.btrim(value.cast("string"), F.lit(JSON_SPACE))


def body_is_object(value: Column, parsed: Column) -> Column:
    """True when the body is valid UTF-8 JSON that is one object and nothing else.

    ``parsed`` is its ``parse_body``. A body that closes the array itself is
    caught by reading it as a field too, which is needed for few bodies only.
    """
    text = body_text(value)
    braces = F.is_valid_utf8(value) & text.startswith("{") & text.endswith("}")
    field = F.from_json(F.concat(F.lit('{"body":'), text, F.lit("}")), BODY_FIELD, _JSON_OPTIONS)
    closes = text.rlike(r"\}[ \t\n\r]*\]")
    return F.coalesce(braces & (F.size(parsed) == 1) & (~closes | field[CORRUPT].isNull()), F.lit(False))


def decoded_fields(is_object: Column, parsed: Column) -> list[Column]:
    """``transaction_id, amount, event_time`` from the typed parse; null
    fields when the body is not a JSON object."""
    return [
        F.when(is_object, parsed["transaction_id"]).alias("transaction_id"),
        F.when(is_object, finite_or_null(parsed["amount"])).alias("amount"),
        F.when(is_object, parse_event_time(parsed["timestamp"])).alias("event_time"),
    ]


def decode_messages_frame(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``is_object, transaction_id, amount,
    event_time`` decoded from the binary ``value`` column.

    The parse and the object check are their own projections, so the
    optimizer runs the JSON parse once per row instead of once per field.
    """
    parsed = df.select(*keep, F.col(value).alias("_value"), parse_body(F.col(value)).alias("_parsed"))
    is_object = body_is_object(F.col("_value"), F.col("_parsed"))
    checked = parsed.select(*keep, F.get("_parsed", F.lit(0)).alias("_parsed"), is_object.alias("is_object"))
    fields = F.struct(*keep, "is_object", *decoded_fields(F.col("is_object"), F.col("_parsed")))
    # The one-element inline is a barrier for predicate pushdown: a later
    # filter on a decoded field (say, event_time is not null) stays above
    # it instead of being rewritten into a second JSON parse below.
    return checked.select(F.inline(F.array(fields)))


def transaction_id_for(seq: Column, prefix: str = "win_", width: int = 6) -> Column:
    """``win_`` plus the counter, zero-padded to at least ``width`` digits.

    ``format_string`` never cuts a longer counter, unlike ``lpad``.
    """
    return F.format_string(f"{prefix}%0{width}d", seq)


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(x, digits)


def iso_seconds_utc(ts: Column) -> Column:
    """A timestamp as UTC text ``yyyy-MM-ddTHH:mm:ssZ``, whole seconds."""
    utc_wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(utc_wall_clock, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def encode_body(transaction_id: Column, amount: Column, timestamp_text: Column) -> Column:
    """The JSON message body as UTF-8 bytes."""
    return F.to_json(
        F.struct(
            transaction_id.alias("transaction_id"),
            amount.alias("amount"),
            timestamp_text.alias("timestamp"),
        )
    ).cast("binary")
