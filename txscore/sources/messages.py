"""Message sources and sinks: broker topics, or folders when offline.

Batch reads take the landed ``tx_messages`` table. Streams read either a
Kafka topic (``format="kafka"``; needs the Kafka connector on the
classpath) or a folder of landed Parquet files with the fixed raw schema,
which gives the same ``value`` column offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.functions.records import RAW_MESSAGE_SCHEMA

# Producer delivery settings: every replica acknowledges, up to 5 retries
# one second apart, 30 s request timeout.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "1000",
    "kafka.request.timeout.ms": "30000",
}


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    starting: str = "latest",
    topic: str = "transactions",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """A stream of raw records with ``msg_id, received_at, value``.

    For Kafka, ``source`` is the bootstrap servers and the broker's offset
    stands in for the record id; for files, ``source`` is a folder read with
    the fixed raw message schema (no inference), with ``nested`` also in the
    folders below it.
    """
    from pyspark.sql import functions as F

    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("timestamp").alias("received_at"),
            "value",
        )
    reader = spark.readStream.schema(RAW_MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if nested:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(source).select("msg_id", "received_at", "value")


def publish_messages(values: DataFrame, sink: str, fmt: str = "parquet", topic: str = "transactions") -> None:
    """Publish unkeyed ``value`` bytes: to a Kafka topic with all-replica
    acknowledgement and retries, or to a folder (replaced) offline."""
    if fmt == "kafka":
        writer = values.select("value").write.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic)
        for key, value in PRODUCER_OPTIONS.items():
            writer = writer.option(key, value)
        writer.save()
        return
    values.select("value").write.mode("overwrite").format(fmt).save(sink)
