"""Passages that repeat earlier text, found by sparse enhanced suffix arrays.

Every window of ``least`` bytes picks one of its ``SEED``-byte strings by
smallest hash. Equal windows pick at the same offset, so all copies of a
passage meet under one seed, and only seeds that occur twice are looked at
further. Inside a long copy the whole surroundings of a seed are equal, which
their hashes show. Where they differ, the text right of each occurrence is a
suffix: sorted, with the common prefixes of neighbours, these form a tree of
intervals that a stack scan reads off. For each interval the text to the left is sorted and scanned
in the same way; an interval there, where the text before it differs, is a
maximal repeat with all of its occurrences. All but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import lookup, spread_join
from txscore.operators.ordered import running_sums
from txscore.session import cut_lineage

SEED = 32
CHUNK_BYTES = 1 << 20
PACKED = ("keys", "surroundings", "docs", "places")
MULTIPLIERS = np.random.default_rng(9).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x = best(x[:-reach], x[reach:])
        reach *= 2
    return best(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def seeds(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What the windows of each text pick: the text's number, the position in
    it, the hash of the string and one of all bytes that any of its windows
    may reach. Near an end of a text, where these are fewer, the last is
    a number of its own.

    ``data`` holds the texts ``ids`` from ``starts`` to ``ends``; no window crosses an end.
    """
    n = len(data) - SEED + 1
    if n < least - SEED + 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    words = np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1)).copy().view("<u8").ravel()
    words ^= words >> np.uint64(29)
    words *= np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    hashes = words[:n] + np.uint64(3) * words[8 : n + 8] + np.uint64(5) * words[16 : n + 16] + np.uint64(7) * words[24 : n + 24]
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    rank = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    width = least - SEED + 1
    picked = slide(rank, width, np.minimum)
    whole = np.zeros(len(data) + 1, np.int8)
    long = ends - starts >= least
    np.add.at(whole, starts[long], 1)
    np.add.at(whole, ends[long] - least + 1, -1)
    picked[np.cumsum(whole[: len(picked)], dtype=np.int8) == 0] = 0
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(slide(np.concatenate([edge, picked, edge]), width, np.maximum)[:n] == rank)
    text = np.searchsorted(ends, at, "right")
    first, last = at - (least - SEED), at + least
    inside = (first >= starts[text]) & (last <= ends[text])
    around = (ids[text].astype(np.uint64) * MULTIPLIERS[0] + at.astype(np.uint64)) * MULTIPLIERS[1]
    total = np.zeros(int(inside.sum()), np.uint64)
    steps = [*range(0, 2 * least - SEED - 8, 8), 2 * least - SEED - 8]
    for k, step in enumerate(steps):
        total += words[first[inside] + step] * MULTIPLIERS[k % len(MULTIPLIERS)]
        total ^= total >> np.uint64(31)
    around[inside] = total
    return text, at - starts[text], hashes[at], around


def intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``length, first, last`` of every interval of the common-prefix tree of a
    sorted list that has a common prefix of ``least`` or more.

    ``common[i]`` is the common prefix of entries ``i`` and ``i + 1``.
    """
    found, stack = [], []
    for i, length in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > length:
            deep, first = stack.pop()
            if deep >= least:
                found.append((deep, first, i))
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def common_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The common prefix of each row with the next."""
    differ = rows[:-1] != rows[1:]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(lengths[:-1], lengths[1:]))


def sort_rows(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by several columns; two-dimensional ones compare as byte strings."""
    flat = [np.ascontiguousarray(k).view(f"V{k.shape[1]}").ravel() if k.ndim == 2 else k for k in keys]
    parts = [np.unique(k, return_inverse=True)[1] if k.dtype.kind == "V" else k for k in flat]
    return np.lexsort(parts[::-1])


def removed_parts(key: np.ndarray, doc: np.ndarray, at: np.ndarray, left: np.ndarray, n_left: np.ndarray, right: np.ndarray, n_right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, end`` of what repeats earlier text around occurrences of seeds.

    ``left`` holds the text before each occurrence backwards, ``right`` the
    text from it on, both padded; ``n_left`` and ``n_right`` are their lengths.
    """
    order = sort_rows(key, right, n_right, left, n_left, doc, at)
    key, doc, at, left, n_left, right, n_right = (x[order] for x in (key, doc, at, left, n_left, right, n_right))
    new_key = np.concatenate(([True], key[1:] != key[:-1]))
    same = ~new_key[1:] & (right[1:] == right[:-1]).all(axis=1) & (left[1:] == left[:-1]).all(axis=1) & (n_right[1:] == n_right[:-1]) & (n_left[1:] == n_left[:-1])
    # Of equal surroundings the first stands for all; the rest repeats it in full.
    again = np.concatenate(([False], same))
    lead = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))
    again &= (doc != doc[lead]) | (at != at[lead])
    out = [(doc[again], at[again] - n_left[again], at[again] + n_right[again])]
    ones = np.flatnonzero(np.concatenate(([True], ~same)))
    group = np.cumsum(new_key)[ones]
    common = common_lengths(right[ones], n_right[ones]) if len(ones) > 1 else np.empty(0, np.int64)
    bounds = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    age = np.empty(len(key), np.int64)
    age[np.lexsort((at, doc))] = np.arange(len(key))
    rows, starts, stops = [], [], []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a < 2:
            continue
        for length, first, last in intervals(common[a : b - 1], max(1, least - left.shape[1])):
            members = ones[a + first : a + last + 1]
            members = members[sort_rows(left[members], n_left[members])]
            before = common_lengths(left[members], n_left[members])
            needed = least - length
            groups = intervals(before, needed) if needed > 0 else [*intervals(before, 1), (0, 0, len(members) - 1)]
            # Deeper groups come first, so each occurrence keeps the longest text that it repeats.
            extras = np.full(len(members), -1)
            for extra, low, high in groups:
                open_ = extras[low : high + 1] < 0
                open_[np.argmin(age[members[low : high + 1]])] = False
                extras[low : high + 1][open_] = extra
            later = members[extras >= 0]
            rows.append(later)
            starts.append(at[later] - extras[extras >= 0])
            stops.append(at[later] + length)
    if rows:
        out.append((doc[np.concatenate(rows)], np.concatenate(starts), np.concatenate(stops)))
    return tuple(np.concatenate(x) for x in zip(*out))


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of spans of each document; touching spans become one."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    block = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])))
    size = int(end.max()) + 1
    reach = np.maximum.accumulate(end + block * size)
    new = np.flatnonzero(np.concatenate(([True], start[1:] + block[1:] * size > reach[:-1])))
    return doc[new], start[new], (reach - block * size)[np.concatenate((new[1:] - 1, [len(doc) - 1]))]


def repeated_spans(docs: DataFrame, least: int = 100) -> DataFrame:
    """``doc_id, spans``: the byte spans of ``docs(doc_id, data)`` that are
    covered by strings of ``least`` bytes which also start earlier, in a
    smaller ``doc_id`` or before in the same document.

    Only documents with such spans appear. ``data`` is binary; rows without
    ``doc_id`` or ``data`` are ignored and no other rows share a ``doc_id``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reach = least - SEED
    docs = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("data") >= least))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
            data = np.frombuffer(b"".join(texts), np.uint8)
            ends = np.cumsum([len(t) for t in texts])
            starts = np.concatenate(([0], ends[:-1]))
            ids = np.array(ids, np.int64)
            text, at, key, around = seeds(data, starts, ends, ids, least)
            bucket = key % np.uint64(parts)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(parts + 1))
            used = np.flatnonzero(np.diff(cuts)).tolist()
            pack = lambda x: pa.array([x[order][cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pack(key), pack(around), pack(ids[text]), pack(at)], ["bucket", *PACKED])

        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("data")):
                ids.append(i)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield rows(ids, texts)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences to look at, with their key, and those that repeat an earlier one in full, without."""
        packed = {name: [] for name in PACKED}
        for batch in batches:
            for name in PACKED:
                packed[name] += [x.as_py() for x in batch.column(name)]
        key, around = (np.frombuffer(b"".join(packed.pop(name)), np.uint64) for name in PACKED[:2])
        doc, at = (np.frombuffer(b"".join(packed.pop(name)), np.int64) for name in PACKED[2:])
        order = np.argsort(key, kind="stable")
        equal = key[order][1:] == key[order][:-1]
        order = order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))] if len(key) else order
        order = order[np.lexsort((at[order], doc[order], around[order], key[order]))]
        key, around, doc, at = key[order], around[order], doc[order], at[order]
        change = lambda *columns: np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))[: len(key)]
        first = change(key, around)
        # The earliest of equal surroundings meets the earliest of others under its key.
        firsts = np.flatnonzero(first)
        group = np.cumsum(change(key))[firsts]
        alone = np.bincount(group, minlength=1)[group] == 1 if len(group) else np.empty(0, bool)
        lead = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        full = ~first & ((doc != doc[lead]) | (at != at[lead]))
        asked = firsts[~alone]
        rows = np.concatenate((asked, np.flatnonzero(full)))
        keys = pa.array(np.concatenate((key[asked].view(np.int64), np.zeros(int(full.sum()), np.int64))), mask=np.arange(len(rows)) >= len(asked))
        yield pa.RecordBatch.from_arrays([pa.array(doc[rows]), pa.array(at[rows]), keys], ["doc_id", "at", "key"])

    picked = docs.select("doc_id", "data").mapInArrow(pick, "bucket int, " + ", ".join(f"{name} binary" for name in PACKED))
    shared = picked.repartition(parts, "bucket").mapInArrow(repeated, "doc_id bigint, at bigint, key bigint")
    full = F.collect_list(F.when(F.col("key").isNull(), F.col("at")))
    asked = F.collect_list(F.when(F.col("key").isNotNull(), F.struct("at", "key")))
    shared = cut_lineage(shared.groupBy("doc_id").agg(full.alias("full"), asked.alias("seeds")))

    around = docs.join(shared.where(F.size("seeds") > 0).select("doc_id", "seeds"), "doc_id").select("doc_id", "data", F.explode("seeds").alias("s"))
    first = F.greatest(F.lit(0), F.col("s.at") - reach).cast("int")
    place = F.col("s.at").cast("int")
    around = around.select("s.key", "doc_id", "s.at", F.substring("data", first + 1, place - first).alias("left"), F.substring("data", place + 1, F.lit(least)).alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def padded(column: pa.Array, width: int, back: bool) -> tuple[np.ndarray, np.ndarray]:
            values = column.to_pylist()
            text = b"".join(v[::-1].ljust(width, b"\0") if back else v.ljust(width, b"\0") for v in values)
            return np.frombuffer(text, np.uint8).reshape(-1, width), np.array([len(v) for v in values])

        def spans(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            number = lambda c: rows.column(c).to_numpy()
            sides = [*padded(rows.column("left"), reach, True), *padded(rows.column("right"), least, False)]
            doc, start, end = merged(*removed_parts(number("key"), number("doc_id"), number("at"), *sides, least))
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc_id", "start", "end"])

        held = None  # rows of the last seed, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys = held.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield spans(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield spans(held)

    found = around.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(compare, "doc_id bigint, start bigint, end bigint")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    span = lambda at: F.struct((at - reach).alias("start"), (at + least).alias("end"))
    found = found.unionByName(shared.where(F.size("full") > 0).select("doc_id", F.transform("full", span).alias("spans")))
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def with_place(rows: DataFrame) -> DataFrame:
    """Add ``place``, which orders the texts of ``rows(doc_id, content, ...)`` by
    ``doc_id``. Only where an id has several texts are these numbered anew."""
    known = rows.where(F.col("doc_id").isNotNull()).select("doc_id", "content")
    spread = known.groupBy("doc_id").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    if spread.where("low != high").isEmpty():
        return rows.withColumn("place", F.col("doc_id"))
    key = F.struct("doc_id", "content").alias("text_key")
    places = running_sums(known.distinct().select(key, F.lit(1).alias("n")), "text_key", ["n"]).select("text_key", F.col("n_upto").alias("place"))
    return spread_join(rows.select("*", key), cut_lineage(places), "text_key").drop("text_key")


def remove_repeats(docs: DataFrame, least: int = 100) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs(doc_id, text, ...)``.

    ``spans`` are the maximal runs of removed bytes and ``kept`` the other
    bytes of the UTF-8 text, joined. A byte is removed if a string of ``least``
    bytes over it also starts earlier in the corpus; strings are judged on
    the input and never cross documents.

    A null text counts as empty. Of documents with one text only the first is
    searched, and the others are removed whole. Repeated rows of one
    document don't count as earlier than each other; different texts under one
    ``doc_id`` follow each other by SHA-256. Rows without ``doc_id`` stay whole
    and don't count as earlier text. An empty table gives an empty result.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint"), data.alias("data")).withColumn("content", F.unhex(F.sha2("data", 256)))
    long = F.octet_length("data") >= least
    copies = rows.where(long & F.col("doc_id").isNotNull()).groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = cut_lineage(copies.where("n > 1").select("content", "first"))
    marked = lookup(with_place(rows), copies, "content").withColumn("again", F.coalesce(long & (F.col("doc_id") != F.col("first")), F.lit(False)))
    spans = cut_lineage(repeated_spans(marked.where(~F.col("again")).select(F.col("place").alias("doc_id"), "data"), least)).withColumnRenamed("doc_id", "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            runs, kept, sizes = [], [], []
            for data, again, spans in zip(batch.column("data"), batch.column("again").to_pylist(), batch.column("spans").to_pylist()):
                data, at, parts = data.as_py(), 0, []
                found = np.array([(0, len(data))] if again else [(s["start"], s["end"]) for s in spans or ()], np.int64).reshape(-1, 2)
                _, start, end = merged(np.zeros(len(found), np.int64), *found.T)
                for a, b in zip(start.tolist(), end.tolist()):
                    parts.append(data[at:a])
                    at = b
                runs.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
                kept.append(b"".join([*parts, data[at:]]))
                sizes.append(len(data))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    joined = marked.select("doc_id", "place", "data", "again").join(spans, "place", "left")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
