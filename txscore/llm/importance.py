"""Drawing the documents that look most like a target text.

Words and runs of words are counted in hashed buckets, once over all documents
and once over the target. The logarithm of the two shares is a bucket's gain,
and a document weighs the sum of its buckets' gains. Gumbel noise added to the
weights turns "the highest scores" into a draw without replacement in
proportion to the weights. The lowest score that is still drawn is found by a
weighted median of medians, so the scores are never sorted as a whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.ordered import running_sums
from txscore.session import cut_lineage

# ASCII letters and digits and everything beyond ASCII, in UTF-8.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words looked up at a time, and known runs that a task remembers.
WORDS_AT_ONCE = 100_000
KNOWN_RUNS = 500_000
# Keys that the last step of a selection may sort directly.
LAST_KEYS = 10_000
KEY = ["neg", "id", "row"]


class Buckets(dict):
    """The bucket of each run of words, worked out once for frequent runs."""

    def __init__(self, number: int) -> None:
        self.number = number

    def __missing__(self, run: bytes) -> int:
        bucket = zlib.crc32(run) % self.number
        if len(self) < KNOWN_RUNS:
            self[run] = bucket
        return bucket


def text_buckets(text: bytes, known: Buckets, longest: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text`` and the bucket of every run of up to
    ``longest`` of them. ``text`` is read piece by piece."""
    matches = WORD_BYTES.finditer(text.lower())
    n, parts, tail = 0, [], []
    while words := [m.group() for _, m in zip(range(WORDS_AT_ONCE), matches)]:
        n += len(words)
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
        line = tail + words
        for k in range(2, longest + 1):
            ends = range(max(k, len(tail) + 1), len(line) + 1)
            parts.append(np.fromiter((known[b" ".join(line[end - k : end])] for end in ends), np.uint32, len(ends)))
        tail = line[max(0, len(line) - longest + 1) :] if longest > 1 else []
    return n, np.concatenate(parts) if parts else np.empty(0, np.uint32)


def bucketed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, n_features, features``: the buckets of each text as packed numbers."""
    width = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(buckets)
        for batch in batches:
            found = [text_buckets(t.as_py() or b"", known, longest) for t in batch.column("text")]
            columns = [
                batch.column("doc_id"),
                pa.array([n for n, _ in found], pa.int64()),
                pa.array([len(f) for _, f in found], pa.int64()),
                pa.array([f.astype(width).tobytes() for _, f in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "features"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall in each bucket; each task adds up its own first."""
    width = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for f in batch.column("features"):
                total += np.bincount(np.frombuffer(f.as_buffer(), width), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its
    share of the source, every count raised by one, rounded down."""
    n = len(source)
    ratio = ((target + 1.0) * (source.sum() + n)) / ((source + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``features`` by ``weight``, the sum of their gains."""
    width = "<u2" if len(gains) <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = [int(gains[np.frombuffer(f.as_buffer(), width)].sum()) for f in batch.column("features")]
            yield batch.drop_columns(["features"]).append_column("weight", pa.array(weight, pa.int64()))

    fields = ", ".join(f"{c} {t}" for c, t in features.dtypes if c != "features")
    return features.mapInArrow(run, f"{fields}, weight bigint")


def weighted_median(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The first of the ascending ``keys`` (rows of three numbers) with half of all weight up to it."""
    order = np.lexsort(keys.T[::-1])
    upto = np.cumsum(weights[order])
    return keys[order[np.searchsorted(upto, upto[-1] / 2)]]


def up_to(pivot: tuple[int, ...]) -> F.Column:
    """Whether a row's key is at most ``pivot``."""
    neg, id_, row = (F.lit(int(x)) for x in pivot)
    return (F.col("neg") < neg) | ((F.col("neg") == neg) & ((F.col("id") < id_) | ((F.col("id") == id_) & (F.col("row") <= row))))


def side_medians(keys: DataFrame) -> dict[bool, tuple[int, np.ndarray]]:
    """The number of ``keys(neg, id, row, low)`` on each side, and the median of
    the tasks' medians, each weighed by the keys it stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: [], False: []}
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in KEY])
            low = batch.column("low").to_numpy(zero_copy_only=False)
            for side, own in ((True, rows[low]), (False, rows[~low])):
                if len(own):
                    found[side].append((weighted_median(own, np.ones(len(own))), len(own)))
        for side, medians in found.items():
            if medians:
                n = np.array([n for _, n in medians])
                middle = weighted_median(np.array([m for m, _ in medians]), n)
                yield pa.RecordBatch.from_pylist([dict(zip(KEY, map(int, middle))) | {"low": side, "n": int(n.sum())}])

    sides: dict[bool, list] = {}
    for r in keys.mapInArrow(run, "neg bigint, id bigint, row bigint, low boolean, n bigint").collect():
        sides.setdefault(r["low"], []).append(((r["neg"], r["id"], r["row"]), r["n"]))
    return {side: (sum(n for _, n in m), weighted_median(np.array([k for k, _ in m]), np.array([n for _, n in m]))) for side, m in sides.items()}


def key_at(keys: DataFrame, k: int) -> tuple[int, ...]:
    """The ``k``-th smallest of the saved and unique ``keys(neg, id, row)``, from 1.

    Every round takes the median of the tasks' medians, weighed by the keys
    each task has left, counts the keys up to it and discards the side without
    the wanted one. That is a fixed share of them at least, so the rounds grow
    with the logarithm of their number. The driver sees one median a task.
    """
    left, pivot = side_medians(keys.withColumn("low", F.lit(True)))[True]
    saved = left
    while left > LAST_KEYS:
        sides = side_medians(keys.withColumn("low", up_to(pivot)))
        below = sides[True][0]
        keys = keys.where(up_to(pivot) if k <= below else ~up_to(pivot))
        left, pivot = sides[k <= below]
        k -= 0 if k <= below else below
        if left < saved / 8:
            keys, saved = cut_lineage(keys), left
    return tuple(sorted(tuple(r) for r in keys.select(KEY).collect())[k - 1])


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs(doc_id, text, ...)``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest ``score``; ``rank`` numbers them from 1 and is null
    for the others. ``target(text)`` holds the texts to look like. Features are
    all runs of up to ``longest`` words, in ``buckets`` buckets. The same
    ``seed`` draws the same documents.

    Ties go to the smaller ``doc_id``, a missing one last; rows equal in both
    are ranked in any order. A null or blank text has no words and weighs 0.
    Repeated rows each count and can each be drawn. Texts of any length are
    read whole. Other columns are ignored. An empty table gives an empty result,
    and with an empty target rare words gain most.
    """
    features = cut_lineage(bucketed(docs, longest, buckets))
    wanted = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(bucketed(wanted, longest, buckets), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = with_weights(features, gains).withColumn("score", score.cast("bigint"))
    last = F.lit(2**63 - 1)
    keyed = {"neg": -F.col("score"), "id": F.coalesce(F.col("doc_id").cast("bigint"), last), "row": F.monotonically_increasing_id()}
    scored = cut_lineage(scored.withColumns(keyed))
    able = F.col("n_words") >= least_words
    k = percent * scored.where(able).count() // 100
    drawn = F.lit(False) if k == 0 else able & up_to(key_at(scored.where(able).select(KEY), k))
    winners = scored.where(drawn).withColumns({"_key": F.struct(*KEY), "_one": F.lit(1).cast("bigint")})
    ranked = running_sums(winners, "_key", ["_one"]).withColumnRenamed("_one_upto", "rank")
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    out = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return ranked.select(out).unionByName(rest.select(out))
