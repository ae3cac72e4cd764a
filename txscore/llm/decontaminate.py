"""Finding benchmark passages in a corpus with DataFrame functions only.

A window of a benchmark item's length is laid over a document so that one of
its five-word shingles falls on its place in the item; without such a shingle the two
have nothing in common. Windows and items get SimHash fingerprints. An index
over items and blocks of bits finds every pair within ``radius`` bits: with one
block more than bits may differ, one block at least is equal. The weighted
similarity of the shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm.common import small
from txscore.session import cut_lineage

SHINGLE = 5


def letter_words(text: Column) -> Column:
    """The lower-case runs of letters and digits of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(words: Column, n: int = SHINGLE) -> Column:
    """A hash of every run of ``n`` words, in order; none for fewer words."""
    runs = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))
    return F.slice(runs, F.lit(1), F.greatest(F.lit(0), F.size(words) - (n - 1)))


def simhash(hashes: Column) -> Column:
    """64 bits; a bit is 1 if it is set in over half of the hashes, repeats included."""
    masks = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    set_in = lambda m: lambda h: h.bitwiseAND(F.lit(m)) != 0
    bits = [F.when(2 * F.size(F.filter(hashes, set_in(m))) > F.size(hashes), F.lit(m)).otherwise(F.lit(0)).cast("bigint") for m in masks]
    while len(bits) > 1:
        bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
    return bits[0]


def numbered(hashes: Column) -> Column:
    """The hashes with their repeats told apart, so that sets of them compare by weight."""
    ordered = F.array_sort(hashes)
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i + 1 - F.array_position(ordered, h)))


def blocks_of(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` keys, one for each block of bits."""
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    part = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*[F.struct(F.lit(i).alias("block"), part(a, b).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8, radius: int = 18) -> DataFrame:
    """``doc_id, item_id, start_word, similarity``: the best window of each
    document of ``docs(doc_id, text)`` for each item of
    ``benchmark(item_id, text)`` that it repeats.

    The similarity is the weighted Jaccard similarity of five-word shingles.
    At 0.8, fingerprints of 64 bits differ in 10 bits on average and in over
    18 in about one pair of 500; closer pairs differ less. Of equally similar
    windows the first counts.

    Letter case, marks and white space don't matter. Null and empty texts,
    rows without ``doc_id`` and items of fewer than five words match nothing.
    Repeated rows give one result. Empty tables give an empty result.
    """
    items = benchmark.select("item_id", letter_words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.select("item_id", F.monotonically_increasing_id().alias("item"), F.size("words").alias("n"), shingle_hashes(F.col("words")).alias("hashes"))
    items = cut_lineage(items)
    index = cut_lineage(items.select("item", "n", F.posexplode("hashes").alias("q", "hash")))
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    words = texts.select("doc_id", letter_words(F.col("text")).alias("words"))
    places = words.select("doc_id", F.posexplode(shingle_hashes(F.col("words"))).alias("p", "hash"))
    windows = places.join(small(index) or index, "hash").groupBy("doc_id", (F.col("p") - F.col("q")).alias("start"), "n")
    windows = windows.agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = cut_lineage(windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "items")).alias("windows")))

    laid = texts.join(small(windows) or windows, "doc_id").select("doc_id", "windows", letter_words(F.col("text")).alias("words"))
    laid = laid.select("doc_id", "words", F.explode("windows").alias("w"))
    first = F.greatest(F.lit(0), F.col("w.start"))
    words = F.slice("words", first + 1, F.greatest(F.lit(0), F.col("w.start") + F.col("w.n") - first))
    laid = laid.select("doc_id", first.alias("start"), F.col("w.items").alias("items"), words.alias("words")).where(F.size("words") >= SHINGLE)
    laid = laid.select("doc_id", "start", "items", shingle_hashes(F.col("words")).alias("hashes")).distinct()
    laid = cut_lineage(laid.withColumn("window", F.monotonically_increasing_id()))

    marked = laid.withColumn("fp", simhash(F.col("hashes")))
    asked = marked.select("window", "doc_id", "start", "fp", "hashes", F.explode("items").alias("item"))
    asked = asked.select("*", F.explode(blocks_of(F.col("fp"), radius)).alias("b")).select("*", "b.block", "b.bits").drop("b")
    items = items.withColumn("item_fp", simhash(F.col("hashes")))
    known = items.select("item_id", "item", "item_fp", F.col("hashes").alias("item_hashes"), F.explode(blocks_of(F.col("item_fp"), radius)).alias("b")).select("*", "b.block", "b.bits").drop("b")
    near = asked.join(small(known) or known, ["item", "block", "bits"]).where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
    near = near.dropDuplicates(["window", "item"])

    both = F.size(F.array_intersect(numbered(F.col("hashes")), numbered(F.col("item_hashes"))))
    similarity = both / (F.size("hashes") + F.size("item_hashes") - both)
    found = near.select("doc_id", "item_id", "start", similarity.alias("similarity")).where(F.col("similarity") >= least_similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("b")).select("doc_id", "item_id", (-F.col("b.back")).alias("start_word"), "b.similarity")
