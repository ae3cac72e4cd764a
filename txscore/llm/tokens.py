"""Writing a corpus as compressed token ids, and reading it back.

The store is a Parquet folder with one row for each segment of a few million
ids. A segment has one frequency table, shared by its blocks; a block holds
whole documents, is coded on its own (see ``rans``) and carries a checksum and
checkpoints from which a reader may start. Segments are numbered by shard, and
shards follow each other in ascending order of ``doc_id``.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscore.llm.rans import Coder, frequency_table

SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1 << 20
LANES = 4096
CHECKPOINT_ROWS = 128
CACHED_PIECES = 800_000
DOCS_AT_ONCE = 500
# Texts that frequent pieces are learned from, and pieces that every task starts with.
SAMPLE_TEXTS = 20_000
SHARED_PIECES = 300_000

BLOCK = pa.struct(
    [
        ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
        ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()), ("before", pa.binary()), ("crc32", pa.int64()),
    ]
)
SEGMENT = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("symbols", pa.binary()), ("freqs", pa.binary()), ("blocks", pa.list_(BLOCK))])
SEGMENT_DDL = (
    "shard int, segment int, n_tokens bigint, symbols binary, freqs binary, blocks array<struct<first: bigint, n_tokens: bigint, "
    "doc_ids: array<bigint>, doc_tokens: array<bigint>, lanes: int, words: binary, states: binary, before: binary, crc32: bigint>>"
)

# Stands between the ids of two texts until the end id takes its place.
TEXT_END = np.uint32(0xFFFFFFFF).tobytes()

# Kinds of ASCII bytes: 1 a letter, 2 a mark that never starts a contraction.
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = 1
KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = 2


def special(text: str) -> bool:
    """Whether a text may hold special tokens, or the mark between texts."""
    return "<|" in text or "\0" in text


def split_pieces(texts: list[str]) -> list[bytes]:
    """The pieces of all texts in lower case, with a zero byte between texts."""
    data = np.frombuffer(" \0 ".join(texts).encode().lower(), np.uint8)
    kinds = KINDS[data]
    cuts = np.flatnonzero(kinds[:-1] + kinds[1:] == 3) + 1
    spaced = np.full(len(data) + len(cuts), 32, np.uint8)
    keep = np.ones(len(spaced), bool)
    keep[cuts + np.arange(len(cuts))] = False
    spaced[keep] = data
    return spaced.tobytes().split()


class PieceEncoder(dict):
    """Token ids of texts by a tokenizer that treats white space and runs of
    letters and marks apart, as word-level BPE does.

    Each distinct piece is tokenized once and then looked up; pieces that have
    not been met for long are forgotten. Texts that may hold the tokenizer's
    special tokens go through the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, known: dict[bytes, bytes] | None = None):
        from tokenizers import Tokenizer

        super().__init__(known or {})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        # Letters that normalize to one letter, as the model spells them. A
        # piece of such letters alone is one word for the model.
        self.letters = {}
        for c in map(chr, [*range(65, 0x250)]):
            plain = self.tokenizer.normalizer.normalize_str(c)
            if c.isalpha() and len(plain) == 1:
                self.letters[c] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        self.spelling = str.maketrans(self.letters)

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            word = piece.decode()
            if word == "\0":
                ids = TEXT_END
            elif self.letters.keys() >= set(word):
                ids = array("I", [t.id for t in self.model.tokenize(word.translate(self.spelling))]).tobytes()
            else:
                ids = self.whole(word)
        self[piece] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end_id`` after each, and where each text ends."""
        odd = {i: self.whole(t) for i, t in enumerate(texts) if special(t)}
        pieces = split_pieces(["\0odd" if i in odd else t for i, t in enumerate(texts)])
        found = map(self.__getitem__, pieces)
        if odd:
            later = iter(odd.values())
            found = (next(later) if p == b"\0odd" else self[p] for p in pieces)
        ids = np.frombuffer(b"".join(found) + TEXT_END, np.uint32).copy()
        ends = np.flatnonzero(ids == 0xFFFFFFFF)
        ids[ends] = end_id
        return ids, ends + 1


ENCODERS: dict[int, PieceEncoder] = {}


def encoder_for(tokenizer_json: str, known: pa.Table | None = None) -> PieceEncoder:
    """The encoder that this Python worker keeps for later tasks, at first with
    the ``ids`` of each ``piece`` that is ``known``."""
    key = hash(tokenizer_json)
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = PieceEncoder(tokenizer_json, known and dict(zip(known["piece"].to_pylist(), known["ids"].to_pylist())))
    return ENCODERS[key]


def frequent_pieces(texts: DataFrame, tokenizer_json: str) -> pa.Table:
    """``piece, ids`` of the pieces that are most frequent in a sample of ``texts(text)``.

    Each is tokenized once for all tasks. The sample and the pieces are bounded
    and only save time: pieces that are missing here are tokenized when met.
    They pass through Spark's driver as two packed columns of a few MB.
    """
    share = min(1.0, SAMPLE_TEXTS / max(1, texts.count()))
    chosen = texts.where(F.col("text").isNotNull()).sample(share, seed=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            found.update(split_pieces([t for t in batch.column("text").to_pylist() if not special(t)]))
        found.pop(b"\0", None)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json)
        for batch in batches:
            pieces = batch.column("piece")
            yield pa.RecordBatch.from_arrays([pieces, pa.array([encoder[p] for p in pieces.to_pylist()], pa.binary())], ["piece", "ids"])

    counts = chosen.select("text").mapInArrow(count, "piece binary, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))
    most = counts.where("n > 1").orderBy(F.desc("n"), "piece").limit(SHARED_PIECES).select("piece")
    tasks = texts.sparkSession.sparkContext.defaultParallelism
    return most.repartition(tasks).mapInArrow(tokenize, "piece binary, ids binary").toArrow()


def segment_row(shard: int, segment: int, first: int, keys: list[int | None], ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """One coded segment. ``first``: ids of the shard before it; ``ends``: where each document ends in ``ids``."""
    symbols, freqs = frequency_table(ids)
    coder, blocks, doc, at = Coder(symbols, freqs), [], 0, 0
    while doc < len(keys):
        last = min(len(keys), int(np.searchsorted(ends, at + BLOCK_IDS)) + 1)
        block = ids[at : ends[last - 1]]
        words, states, before = coder.encode(block, min(LANES, max(1, len(block) // 256)), CHECKPOINT_ROWS)
        blocks.append(
            {
                "first": first + at, "n_tokens": len(block), "doc_ids": keys[doc:last], "doc_tokens": np.diff(ends[doc:last], prepend=at),
                "lanes": states.shape[1], "words": words.astype("<u4").tobytes(), "states": states.astype("<u8").tobytes(), "before": before.astype("<i8").tobytes(),
                "crc32": zlib.crc32(block.astype("<u4")),
            }
        )
        doc, at = last, int(ends[last - 1])
    row = {"shard": shard, "segment": segment, "n_tokens": len(ids), "symbols": symbols.astype("<u4").tobytes(), "freqs": freqs.astype("<u4").tobytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], schema=SEGMENT)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of every whole text of ``docs(doc_id, text, ...)``
    to the new folder ``path``, ``end_id`` after each document.

    A null text counts as empty and gives the end id alone. Rows without
    ``doc_id`` come first. Repeated rows are each written. An empty table
    gives a store without documents.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    known = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs.select(F.col("text").cast("string")), tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = encoder_for(tokenizer_json, known.value), TaskContext.get().partitionId()
        keys, held, size, first, segment = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            ends = np.concatenate([e + n for (_, e), n in zip(held, np.cumsum([0] + [len(i) for i, _ in held]))])
            return segment_row(shard, segment, first, keys, np.concatenate([i for i, _ in held]), ends)

        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                held.append(encoder.encode([t or "" for t in part.column("text").to_pylist()], end_id))
                keys += part.column("doc_id").to_pylist()
                size += len(held[-1][0])
                if size >= SEGMENT_IDS:
                    yield row()
                    keys, held, size, first, segment = [], [], 0, first + size, segment + 1
        if keys:
            yield row()

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(run, SEGMENT_DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for every document of a token store.

    ``start`` counts the ids of all documents before it and ``ids`` are
    little-endian unsigned 32-bit integers. A block whose checksum doesn't
    hold raises an error.
    """
    store = spark.read.schema(SEGMENT_DDL).parquet(path)
    blocks = store.select("shard", "symbols", "freqs", F.explode("blocks").alias("b")).select("shard", "symbols", "freqs", "b.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                coder = Coder(np.frombuffer(b["symbols"], "<u4"), np.frombuffer(b["freqs"], "<u4"))
                states = np.frombuffer(b["states"], "<u8").reshape(-1, b["lanes"])
                data = coder.decode(np.frombuffer(b["words"], "<u4"), states, np.frombuffer(b["before"], "<i8"), b["n_tokens"], CHECKPOINT_ROWS).astype("<u4").tobytes()
                if zlib.crc32(data) != b["crc32"]:
                    raise ValueError(f"damaged block at id {b['first']} of shard {b['shard']}")
                ends = np.cumsum(b["doc_tokens"]).tolist()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["shard"]] * len(ends), pa.int32()), pa.array(b["doc_ids"], pa.int64()), pa.array([b["first"] + s for s in starts], pa.int64()),
                        pa.array(b["doc_tokens"], pa.int64()), pa.array([data[4 * s : 4 * e] for s, e in zip(starts, ends)], pa.binary()),
                    ],
                    ["shard", "doc_id", "at", "n_tokens", "ids"],
                )

    docs = blocks.mapInArrow(run, "shard int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    # One row for each task that wrote the store: small enough to send to every reader.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("_n")).select("shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("_before") + F.col("at")).alias("start"), "n_tokens", "ids")
