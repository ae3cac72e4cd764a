"""Mixing sources to target weights.

Sources get targets in words. Each target is turned into equal-size blocks by
Sainte-Laguë apportionment (highest quotients), first over the sources, then
over the shards of each source. A shard lays its documents end to end in a
seeded order and the quota takes the first blocks of that order, starting over
when a source is repeated. Blocks are never built as rows: the words a
document gives follow from its place in the order, so small blocks cost
nothing and keep small sources close to their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore.llm.common import WORD

BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn, over
    and over. They share ``share`` times all words by weight, but none gets
    more than ``most_repeats`` times its own size; the rest is shared again
    by weight among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("_cap", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources that reach their cap first come first; what is left per unit of
    # weight rises until the first source that stays below its cap.
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("_level", left / F.sum("_w").over(later))
    level = F.max("_level").over(everything)
    return levels.withColumn("target", F.least(F.col("_cap"), F.col("_w") * level)).drop("_w", "_cap", "_level")


def apportion(parties: DataFrame, group: list[str], key: str, votes: Column, seats: Column, out: str) -> DataFrame:
    """Add ``out``: the seats each row gets in its ``group`` by the highest
    quotients ``votes / 1, votes / 3, votes / 5, ...``; ties go to the
    smaller ``key``.

    With ``v`` votes per seat on average every party surely keeps the seats
    whose quotients beat the strictest divisor, so only about two quotients a
    party are ranked, however many seats there are.
    """
    whole = Window.partitionBy(*group)
    p = parties.withColumns({"_v": votes.cast("double"), "_s": seats.cast("double")})
    p = p.withColumns({"_all": F.sum("_v").over(whole), "_n": F.count(F.lit(1)).over(whole)})
    seats_of = lambda total: F.floor(F.col("_v") * total / F.col("_all") + 0.5)
    sure = F.when((F.col("_all") > 0) & (F.col("_v") > 0), F.greatest(F.lit(0), seats_of(F.col("_s") - F.col("_n") / 2) - 1)).otherwise(0)
    most = F.when((F.col("_all") > 0) & (F.col("_v") > 0), seats_of(F.col("_s") + F.col("_n") / 2) + 1).otherwise(0)
    p = p.withColumns({"_sure": sure.cast("bigint"), "_most": most.cast("bigint")})
    p = p.withColumn("_open", F.col("_s") - F.sum("_sure").over(whole))
    extra = p.withColumn("_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    best = Window.partitionBy(*group).orderBy((F.col("_v") / (2 * F.col("_seat") - 1)).desc_nulls_last(), F.col(key).asc_nulls_last())
    won = F.col("_seat").isNotNull() & (F.row_number().over(best) <= F.col("_open"))
    kept = [c for c in parties.columns]
    return (
        extra.withColumn("_won", won.cast("bigint"))
        .groupBy(*kept)
        .agg((F.first("_sure") + F.sum("_won")).alias(out))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 8,
    shard_words: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """Add ``source_size, target, taken, repeats, extra_words`` to every row of
    ``docs(doc_id, source, size, ...)``, where ``size`` counts words or tokens.

    ``taken`` counts the words that the mix takes from the row: ``repeats``
    times the whole text and then its first or only ``extra_words`` words. It
    is never above ``most_repeats`` times ``size``. The same input and seed
    give the same mix under any partitioning.

    A null source is a source of its own. Documents of size 0 or null give
    nothing. Repeated rows each count. ``size`` is read twice, so a
    caller that counts it from long texts saves it first. Other columns pass through,
    except that columns named as the added ones are replaced. An empty table
    gives an empty result.
    """
    added = ["source_size", "target", "taken", "repeats", "extra_words"]
    docs = docs.drop(*added)
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("bigint")
    sized = docs.withColumns({"size": size, "_place": place, "_bucket": F.pmod(place, F.lit(BUCKETS))})
    # One small table of words by source and bucket gives all totals. A shard
    # is a run of buckets, so a large source is split over many tasks.
    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    sources = source_targets(buckets.groupBy("source").agg(F.sum("_words").alias("source_size")), list(weights), share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = sources.withColumns({"_blocks": blocks, "_one": F.lit(0)})
    sources = apportion(sources, ["_one"], "source", F.col("target"), F.col("_blocks"), "_quota").drop("_one", "_blocks")
    sources = sources.withColumn("_shards", F.least(F.lit(BUCKETS), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))))
    shard = F.floor(F.col("_bucket") * F.col("_shards") / BUCKETS).cast("bigint")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    shards = (
        buckets.alias("b")
        .join(sources.alias("s"), same_source("b", "s"))
        .select("b.source", "s._quota", shard.alias("_shard"), "_words")
        .groupBy("source", "_shard", "_quota")
        .agg(F.sum("_words").alias("_shard_words"))
    )
    quotas = apportion(shards, ["source"], "_shard", F.col("_shard_words"), F.col("_quota"), "_shard_quota").select(
        F.col("source").alias("_source"), F.col("_shard").alias("_at"), "_shard_words", "_shard_quota"
    )
    placed = (
        sized.alias("d")
        .join(sources.select("source", "source_size", "target", "_shards").alias("s"), same_source("d", "s"))
        .select("d.*", "s.source_size", "s.target", shard.alias("_shard"))
    )
    order = Window.partitionBy("source", "_shard").orderBy("_place", "doc_id", "size")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.withColumn("_start", start)
    given = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_at")))
    in_shard = F.ceil(F.col("_shard_words") / block_words)
    quota = F.least(F.col("_shard_quota"), in_shard * most_repeats)
    repeats = F.when(in_shard > 0, F.floor(quota / in_shard)).otherwise(0)
    given = given.withColumns({"repeats": repeats.cast("bigint"), "_rest": F.when(in_shard > 0, quota % in_shard).otherwise(0) * block_words})
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start"))).cast("bigint")
    given = given.withColumn("extra_words", extra)
    return given.withColumn("taken", F.col("repeats") * F.col("size") + F.col("extra_words")).select(*docs.columns, *added)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(mix: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of a mix, one row for each time that one is taken.

    Takes the rows of ``mix_sources``. A document that is taken in part
    keeps its first words, and ``n_chars`` follows the text. Documents of
    which nothing is taken are left out.
    """
    whole = F.when(F.col("repeats") > 0, F.array_repeat(F.lit(0).cast("bigint"), F.col("repeats").cast("int"))).otherwise(F.array().cast("array<bigint>"))
    part = F.when((F.col("extra_words") > 0), F.array("extra_words")).otherwise(F.array().cast("array<bigint>"))
    rows = mix.where(F.col("taken") > 0).withColumn("_cut", F.explode(F.concat(whole, part)))
    cut = (F.col("_cut") > 0) & (F.col("_cut") < F.col("size"))
    rows = rows.withColumn("text", F.when(cut, first_words(F.col("text"), F.col("_cut"))).otherwise(F.col("text")))
    if "n_chars" in columns:
        kind = dict(mix.dtypes)["n_chars"]
        rows = rows.withColumn("n_chars", F.when(cut, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return rows.select(*columns)
