"""WARC archives in which equal payloads are stored once.

The largest page id of those with one payload keeps the response; the others
become revisit records that refer to it. Only headers are shuffled to find
them. Records are written with Spark's text writer and read back by a
separator no payload can hold: each record starts with its version and the id
of this archive, which is drawn anew for each one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm.common import lookup

CRLF = "\r\n"
END = CRLF * 2


def resolve_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``payload`` (UTF-8, empty for null), ``payload_bytes``, ``digest``
    (SHA-1) and ``refers_to`` to ``pages(page_id, url, html)``.

    ``refers_to`` is the largest ``page_id`` with the same payload of at least
    ``least_bytes`` bytes, and null on the rows of that page and of smaller
    payloads.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")})
    headers = rows.where(F.col("payload_bytes") >= least_bytes).select("digest", "page_id")
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("_n"))
    originals = originals.where((F.col("_n") > 1) & F.col("original").isNotNull()).select("digest", "original")
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id")) & (F.col("payload_bytes") >= least_bytes)
    return lookup(rows, originals, "digest").withColumn("refers_to", F.when(again, F.col("original"))).drop("original")


def version_line(archive_id: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def write_warc(pages: DataFrame, path: str, least_bytes: int = 1000, date: str | None = None) -> str:
    """Write a record for every row of ``pages(page_id, url, html)`` to the new
    folder ``path`` and return the id of the archive.

    Headers are made anew; ``date`` (now, if not given) is the date of all
    records. A null html is an empty payload, a null url an empty one, and line
    breaks in a url are escaped. Repeated rows each get a record; those of the
    page that keeps a payload are all responses. An empty table gives an
    archive of its information record alone.
    """
    archive_id = str(uuid.uuid4())
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    profile = f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}WARC-Refers-To: "
    record = F.concat(
        F.lit(version_line(archive_id) + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{CRLF}WARC-Record-ID: "), name(F.col("page_id")), F.lit(f"{CRLF}WARC-Date: {date}{CRLF}WARC-Target-URI: "), url,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(CRLF),
        F.when(revisit, F.concat(F.lit(profile), name(F.col("refers_to")), F.lit(CRLF))).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        (F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))).cast("string"), F.lit(END),
        http, F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")),
    )
    info = f"format: WARC File Format 1.1{CRLF}"
    first = f"{version_line(archive_id)}WARC-Type: warcinfo{CRLF}WARC-Record-ID: <urn:uuid:{archive_id}>{CRLF}WARC-Date: {date}{CRLF}Content-Type: application/warc-fields{CRLF}Content-Length: {len(info)}{END}{info}"
    records = resolve_revisits(pages, least_bytes).select(record.alias("value"))
    records = records.unionByName(pages.sparkSession.range(1).select(F.lit(first).alias("value")))
    records.write.option("lineSep", END).text(path)
    return archive_id


def field(head: Column, name: str) -> Column:
    """The value of a header line, null if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?m)^{name}: (.*?)\r?$", 1), F.lit(""))


def read_warc(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload`` of every page record of an archive.

    ``payload`` is null for revisits. A record that is shorter than it says,
    or whose payload has another digest, raises an error.
    """
    text = spark.read.option("lineSep", version_line(archive_id)).text(path).where(F.length("value") > 0)
    record = text.select("value", F.substring_index("value", END, 1).alias("head"))
    record = record.where(field(F.col("head"), "WARC-Type").isin("response", "revisit"))
    page = lambda name: F.nullif(F.regexp_extract("head", rf"(?m)^{name}: <urn:page:(-?\d*)>", 1), F.lit("")).cast("bigint")
    length = field(F.col("head"), "Content-Length").cast("int")
    record = record.withColumn("block", F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, length))
    record = record.withColumns({"http": F.substring_index(F.col("block").cast("string"), END, 1), "whole": F.octet_length("block") == length})
    payload = F.substring(F.col("block"), F.octet_length("http") + 5, F.octet_length("block"))
    kind = field(F.col("head"), "WARC-Type")
    digest = F.substring_index(field(F.col("head"), "WARC-Payload-Digest"), ":", -1)
    rows = record.select(
        page("WARC-Record-ID").alias("page_id"), field(F.col("head"), "WARC-Target-URI").alias("url"), kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field(F.col("http"), "Content-Length").cast("bigint").alias("payload_bytes"), digest.alias("payload_digest"), F.when(kind == "response", payload).alias("payload"), "whole",
    )
    sound = F.col("whole") & (F.col("payload").isNull() | (F.sha1("payload") == F.col("payload_digest")))
    damaged = F.raise_error(F.concat(F.lit("damaged record of page "), F.coalesce(F.col("page_id").cast("string"), F.lit("null"))))
    return rows.withColumn("payload_digest", F.when(sound, F.col("payload_digest")).otherwise(damaged)).drop("whole")
