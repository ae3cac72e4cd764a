"""A text quality score from compressed sizes.

Two zstandard dictionaries are trained on pieces of good and of bad labelled
texts. A text that is like the good ones compresses better with the good
dictionary, so the difference of its two compressed sizes, normalised by
their sum, tells the classes apart. A logistic fit on further labelled texts
turns that difference, with the sizes against the raw length (they show
repetition), into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from txscore.session import cut_lineage

LEVEL = 3
DICTIONARY_BYTES = 1 << 18
CHUNK_BYTES = 2048  # compressed one by one, so that a long text keeps leaning on the dictionary
PIECE_BYTES = 512
PIECES_PER_TEXT = 8


@dataclass
class QualityModel:
    """``good`` and ``bad``: dictionaries with a flag for trained ones;
    ``weights``: of the standardised features, the last for the constant."""

    good: tuple[bytes, bool]
    bad: tuple[bytes, bool]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def make_dictionary(pieces: list[bytes]) -> tuple[bytes, bool]:
    """A trained dictionary, or the pieces themselves where they are too few to train one."""
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
    if size >= 4096:
        try:
            return zstd.train_dictionary(size, pieces).as_bytes(), True
        except zstd.ZstdError:
            pass  # the trainer wants more or more varied text
    return b"\n".join(pieces)[-DICTIONARY_BYTES:] or b"\n" * 8, False


class SizeFeatures:
    """Compressed sizes of texts with either dictionary and with none."""

    def __init__(self, good: tuple[bytes, bool], bad: tuple[bytes, bool]):
        self.coders = []
        for data, trained in (good, bad):
            d = zstd.ZstdCompressionDict(data, dict_type=zstd.DICT_TYPE_FULLDICT if trained else zstd.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.coders.append(zstd.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False))
        self.plain = zstd.ZstdCompressor(level=LEVEL)

    def of(self, text: str) -> list[float]:
        data = text.encode()
        chunks = [data[i : i + CHUNK_BYTES] for i in range(0, max(1, len(data)), CHUNK_BYTES)]
        good, bad = (sum(len(c.compress(x)) for x in chunks) for c in self.coders)
        length = len(data) + 20
        return [(bad - good) / (bad + good), min(good, bad) / length, len(self.plain.compress(data)) / length]


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (len(w) - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = 3000, calibration_texts: int = 6000, seed: int = 11) -> QualityModel | float:
    """Fit the score on ``docs(doc_id, text)`` labelled by ``labels(doc_id, quality)``.

    The fit uses a bounded sample by seeded hash: ``texts_per_class`` texts of
    each class for the dictionaries and ``calibration_texts`` others for the
    probability. Labels other than 0 and 1, documents labelled both ways and
    labels without a document don't count. Where one class is missing the
    result is a number, the share of good labels (0.5 without any).
    """
    clean = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    clean = clean.agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    clean = clean.select("doc_id", "quality", F.xxhash64(F.lit(seed), "doc_id").alias("_h"))
    part = lambda rows, role, n: rows.orderBy("_h", "doc_id").limit(n).select("doc_id", "quality", F.lit(role).alias("role"))
    even = F.col("_h") % 2 == 0
    chosen = part(clean.where(even & (F.col("quality") == 1)), "dictionary", texts_per_class)
    chosen = chosen.unionByName(part(clean.where(even & (F.col("quality") == 0)), "dictionary", texts_per_class))
    chosen = chosen.unionByName(part(clean.where(~even), "calibration", calibration_texts))
    # At most 2 * texts_per_class + calibration_texts narrow rows.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "role", F.coalesce("text", F.lit("")).alias("text")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, text in zip(batch.column("quality").to_pylist(), batch.column("text")):
                data = text.as_py().encode()
                starts = sorted({int(i) for i in np.linspace(0, max(0, len(data) - PIECE_BYTES), PIECES_PER_TEXT)})
                found = [data[i : i + PIECE_BYTES] for i in starts] if len(data) > PIECE_BYTES else [data]
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(found), pa.int32()), pa.array(found, pa.binary())], ["quality", "piece"])

    texts = sample.select(F.col("quality").cast("int"), "text", "role", "doc_id")
    rows = texts.where("role = 'dictionary'").orderBy("doc_id").select("quality", "text").mapInArrow(pieces, "quality int, piece binary").collect()
    by_class = [[bytes(r.piece) for r in rows if r.quality == q and r.piece] for q in (0, 1)]
    if not all(by_class):
        n, good = clean.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0))).first()
        return float(good / n) if n else 0.5
    bad, good = map(make_dictionary, by_class)
    features = size_features(texts.where("role = 'calibration'"), ["quality"], good, bad).collect()
    if len({r.quality for r in features}) < 2:
        features = size_features(texts, ["quality"], good, bad).collect()
    x = np.array([r._sizes for r in features])
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    return QualityModel(good, bad, mean, scale, logistic((x - mean) / scale, np.array([r.quality for r in features])))


def size_features(texts: DataFrame, keep: list[str], good: tuple[bytes, bool], bad: tuple[bytes, bool]) -> DataFrame:
    """The columns ``keep`` of ``texts``, and ``_sizes`` with the features of its column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = SizeFeatures(good, bad)
        for batch in batches:
            sizes = [features.of(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(sizes, pa.list_(pa.float64()))], [*keep, "_sizes"])

    fields = [texts.schema[n] for n in keep]
    return texts.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, StructType([*fields, StructField("_sizes", ArrayType(DoubleType()))]))


def score_quality(docs: DataFrame, model: QualityModel | float, keep: tuple[str, ...] = ("doc_id",), out: str = "score") -> DataFrame:
    """The columns ``keep`` of every row of ``docs(text, ...)`` and ``out``,
    the probability that the whole text is good.

    A null text counts as empty, and an empty text gets a score too. Repeated
    rows each appear. A column of ``keep`` that is named like ``out`` is
    replaced. An empty table gives an empty result.
    """
    names = [n for n in keep if n != out]
    if isinstance(model, float):
        return docs.select(*names, F.lit(model).alias(out))
    sizes = size_features(docs, names, model.good, model.bad)
    terms = [(F.col("_sizes")[i] - float(m)) / float(s) * float(w) for i, (m, s, w) in enumerate(zip(model.mean, model.scale, model.weights))]
    return sizes.select(*names, (1 / (1 + F.exp(-(sum(terms) + float(model.weights[-1]))))).alias(out))
