"""Exact copies among texts of any number and size.

The texts are laid down in an extendible-hash index on shared files. A
directory maps the leading bits of a text's hash to a bucket, and doubles for
as long as a bucket is overfull and can still be split. Each task owns a range
of the hash: it walks through its texts in hash order, chains those whose
hashes collide and compares their bytes. A bucket that no bit can split, such
as one text that was copied a million times, is dealt to several owners,
and the first text of each is compared once more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import lookup, small
from txscore.session import cut_lineage, run_folder

# The directory has at most 2 ** DEPTH entries, so it may be sent to every task.
DEPTH = 20
BUCKET_BYTES = 64 << 20
# What a row weighs beside its text.
ROW_BYTES = 64


def grow_directory(sizes: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each directory entry, named by the first hash cell it holds.

    ``sizes`` are the bytes in each cell, a power of two of them. The directory
    starts with one entry and doubles until no bucket exceeds ``capacity`` or
    every cell has an entry. Entries whose bucket was never overfull share it.
    """
    depth = len(sizes).bit_length() - 1
    bucket = np.zeros(1, dtype=np.int64)
    for d in range(depth):
        overfull = sizes.reshape(2**d, -1).sum(axis=1) > capacity
        if not overfull.any():
            break
        own = np.arange(2 ** (d + 1), dtype=np.int64) << (depth - d - 1)
        bucket = np.where(np.repeat(overfull, 2), own, np.repeat(bucket, 2))
    return bucket


def key_owners(sizes: np.ndarray, capacity: float) -> tuple[np.ndarray, np.ndarray]:
    """The first owner of each directory entry and the number of owners that
    share its bucket. Neighbouring small buckets have one owner."""
    bucket = grow_directory(sizes, capacity)
    names, entry = np.unique(bucket, return_inverse=True)
    load = np.add.reduceat(sizes, names)
    first = (np.cumsum(load) - load) // capacity
    return first.astype(np.int64)[entry], np.maximum(1, np.ceil(load / capacity)).astype(np.int64)[entry]


def write_index(texts: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Lay ``texts(doc_id, text, key)`` down at ``path`` by ranges of their hash ``key``.

    Each row gets a number ``row``, and equal keys follow one another.
    """
    spark = texts.sparkSession
    cell = F.shiftrightunsigned("key", 64 - DEPTH).cast("int").alias("cell")
    weights = texts.groupBy(cell).agg(F.sum(F.octet_length("text") + F.lit(ROW_BYTES).cast("bigint")).alias("bytes")).toPandas()
    sizes = np.zeros(2**DEPTH, dtype=np.int64)
    sizes[weights["cell"].to_numpy(dtype=np.int64)] = weights["bytes"].to_numpy(dtype=np.int64)
    capacity = max(1.0, min(bucket_bytes, sizes.sum() / (2 * spark.sparkContext.defaultParallelism)))
    first, owners = key_owners(sizes, capacity)
    entries = pa.table({"entry": np.arange(len(first)), "first": first, "owners": owners})
    directory = F.broadcast(spark.createDataFrame(entries))
    bits = len(first).bit_length() - 1
    entry = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("bigint")
    owner = F.col("first") + F.pmod(F.xxhash64("doc_id", F.lit("owner")), F.col("owners"))
    (
        texts.withColumn("entry", entry)
        .join(directory, "entry")
        .withColumn("owner", owner.cast("int"))
        .repartitionById(int((first + owners).max()), F.col("owner"))
        .sortWithinPartitions("key")
        .select(F.monotonically_increasing_id().alias("row"), "key", "doc_id", "text")
        .write.parquet(path)
    )


def compare_chains(rows: DataFrame) -> DataFrame:
    """``row, key, doc_id, first, digest`` of every one of ``rows(row, key, doc_id, text)``.

    ``first`` is the row with the same bytes that came first among neighbours
    of one key, and ``digest`` the SHA-256 of the text.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, entries = None, []
        for batch in batches:
            first, digest = [], []
            for row, k, text in zip(batch.column("row").to_pylist(), batch.column("key").to_pylist(), batch.column("text")):
                if k != key:
                    key, entries = k, []
                text = text.as_py()
                entry = next((e for e in entries if e[0] == text), None)
                if entry is None:
                    entry = (text, row, hashlib.sha256(text).hexdigest())
                    entries.append(entry)
                first.append(entry[1])
                digest.append(entry[2])
            columns = [batch.column(c) for c in ("row", "key", "doc_id")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first, pa.int64()), pa.array(digest, pa.string())], ["row", "key", "doc_id", "first", "digest"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.select("row", "key", "doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        chain, f"row bigint, key bigint, doc_id {kind}, first bigint, digest string"
    )


def find_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, index: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text, ...)``.

    Rows are copies of each other when their texts are equal byte by byte. Of
    each group the row with the largest ``doc_id`` is kept. ``index`` is the
    new folder that the index is written to, by default one in the shared work
    folder.

    A null text counts as empty. A missing ``doc_id`` is smaller than any
    other. Of repeated rows with the largest ``doc_id`` one is kept. Texts of
    any length are compared whole, one at a time. Other columns are ignored,
    and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = index or run_folder(spark, "copy-index")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    write_index(docs.select("doc_id", text.alias("text")).withColumn("key", F.xxhash64("text")), path, bucket_bytes)
    index_rows = spark.read.parquet(path)
    owned = cut_lineage(compare_chains(index_rows))

    # Where several owners or colliding texts share a key, the first rows of each meet in one task.
    firsts = owned.where(F.col("row") == F.col("first")).select("row", "key")
    shared = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    again = cut_lineage(firsts.join(shared, "key", "left_semi").select("row"))
    met = index_rows.join(small(again) or again, "row").repartition("key").sortWithinPartitions("key")
    merged = compare_chains(met).where(F.col("row") != F.col("first")).select(F.col("row").alias("first"), F.col("first").alias("_top"))
    rows = cut_lineage(lookup(owned, merged, "first").withColumn("first", F.coalesce("_top", "first")).drop("_top", "key"))

    me = F.struct("doc_id", "row")
    groups = rows.groupBy("first").agg(F.max(me).alias("keeper"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    found = lookup(rows, groups, "first").withColumn("keeper", F.coalesce("keeper", me))
    return found.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
