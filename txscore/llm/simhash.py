"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found in two steps. Split into
``radius + 3`` blocks of bits, two such fingerprints agree on at least three
blocks, so they meet in one of the tables keyed by three blocks. Inside a
table a pivot distance table (the Hamming distances of each fingerprint to a
set of reference fingerprints) discards pairs: distances to any reference
differ by at most the distance of the pair. The survivors are compared bit by
bit. Only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import connected_components, lookup
from txscore.session import cut_lineage

SEED = 42
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one UTF-8 text over its word shingles, repeats included.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes. A
    text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The integers ``keys`` and ``fp`` for every row of ``docs(text, ...)``, ``fp`` as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            fps = np.fromiter((text_fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(fps.view(np.int64))], [*keys, "fp"])

    rows = docs.select(*[F.col(k).cast("bigint") for k in keys], F.col("text").cast("string"))
    return rows.mapInArrow(run, ", ".join(f"{k} bigint" for k in (*keys, "fp")))


def close_pairs(group: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links between fingerprints of one group that are at most
    ``radius`` bits apart, without links between rows that are joined already.

    Rows of a group stand together. Memory grows with the rows, not with the
    pairs.
    """
    far = np.bitwise_count(fp[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    root = np.arange(len(fp))
    left, right = [], []

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    live = np.arange(len(fp))
    shift = 0
    while len(live):
        shift += 1
        live = live[live + shift < len(fp)]
        live = live[group[live] == group[live + shift]]
        i = live[root[live] != root[live + shift]]
        for pivot in range(far.shape[1]):
            i = i[np.abs(far[i, pivot] - far[i + shift, pivot]) <= radius]
        i = i[np.bitwise_count(fp[i] ^ fp[i + shift]) <= radius]
        for a in i.tolist():
            x, y = top(a), top(a + shift)
            if x != y:
                root[max(x, y)] = min(x, y)
                left.append(a)
                right.append(a + shift)
        if len(i):
            while not np.array_equal(up := root[root], root):
                root = up
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def fingerprint_links(reps: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between the rows of ``reps(fp, rep)`` whose
    fingerprints are at most ``radius`` bits apart, enough to connect all
    that are connected."""
    blocks = radius + 3
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    block = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    masks = np.array([sum(block[i] for i in c) for c in combinations(range(blocks), 3)], dtype=np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)])
    tables = reps.select("fp", "rep", F.explode(keys).alias("k")).select("k.t", "k.key", "fp", "rep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the rows of the last group, which may go on

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            group = np.zeros(rows.shape[1], dtype=np.int64)
            group[new] = 1
            a, b = close_pairs(np.cumsum(group), rows[2].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(rows[3][a]), pa.array(rows[3][b])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            at = int(np.argmax(last))
            if at == 0 and held and held[0][0, 0] == rows[0, 0] and held[0][1, 0] == rows[1, 0]:
                held.append(rows)
                continue
            if held or at:
                yield links(np.ascontiguousarray(np.concatenate([*held, rows[:, :at]], axis=1)))
            held = [rows[:, at:]]
        if held:
            yield links(np.ascontiguousarray(np.concatenate(held, axis=1)))

    return tables.repartition("t", "key").sortWithinPartitions("t", "key", "fp").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs(doc_id, text, ...)``.

    Documents are linked when the SimHash fingerprints of their ``shingle``-word
    shingles differ in at most ``radius`` bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to, itself included.

    A null or blank text has fingerprint 0 and links like any other. Repeated
    rows each appear. A null ``doc_id`` gives its links to the others, and its
    own component is null if no other document is linked. An empty table gives
    an empty result.
    """
    fps = cut_lineage(fingerprints(docs, shingle))
    reps = fps.groupBy("fp").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("n"))
    links = fingerprint_links(reps.where(F.col("rep").isNotNull()).select("fp", "rep"), radius)
    components = connected_components(links)
    # Most fingerprints stand alone; only the others need a look-up.
    joined = reps.join(components, F.col("rep") == F.col("node"), "left")
    groups = joined.where((F.col("n") > 1) | F.col("component").isNotNull()).select("fp", F.coalesce("component", "rep").alias("component"))
    return lookup(fps, groups, "fp").select("doc_id", "fp", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near duplicates in ``docs``.

    The row with the smallest ``doc_id`` stays; rows without one come last.
    Texts alone decide what is a group, so unrelated texts that share a
    ``doc_id`` all stay.
    """
    marked = docs.withColumn("_digest", F.xxhash64("text"))
    rows = cut_lineage(fingerprints(marked, shingle, ("doc_id", "_digest")))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_digest")
    fps = cut_lineage(rows.groupBy("fp").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("n")))
    components = connected_components(fingerprint_links(fps.select("fp", F.col("fp").alias("rep")), radius))
    # Most fingerprints stand alone; only the others need a look-up.
    joined = fps.join(components, F.col("fp") == F.col("node"), "left").where((F.col("n") > 1) | F.col("component").isNotNull())
    groups = cut_lineage(joined.select("fp", "first", F.coalesce("component", "fp").alias("component")))
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"))
    found = lookup(rows, groups.join(kept, "component").select("fp", "kept"), "fp").where(F.col("kept").isNotNull())
    found = found.groupBy("doc_id", "_digest").agg(F.max(row == F.col("kept")).alias("stays"), F.count(F.lit(1)).alias("n"))
    found = cut_lineage(found.where(~F.col("stays") | (F.col("n") > 1)).withColumnsRenamed({"doc_id": "again_id", "_digest": "again_digest"}))
    same = F.col("doc_id").eqNullSafe(F.col("again_id")) & (F.col("_digest") == F.col("again_digest"))
    once = marked.join(found, same, "left_anti")
    copied = marked.join(found.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "_digest"])
    return once.unionByName(copied).select(*docs.columns)
