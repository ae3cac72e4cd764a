"""Joins, sizes and connected components that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.session import cut_lineage

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SALTS = 16
# Rows of a few numbers or a digest that may be sent to every executor.
BROADCAST_ROWS = 500_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def small(table: DataFrame) -> DataFrame | None:
    """A saved table of narrow rows, marked for broadcast, if it is counted to be small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else None


def spread_join(rows: DataFrame, table: DataFrame, key: str, salts: int = SALTS) -> DataFrame:
    """Left join ``rows`` with ``table``, which has one row per ``key``.

    The rows of one key are spread over ``salts`` tasks and the table's rows
    are repeated for each, so a key that holds a third of all rows is no
    bottleneck. Rows whose key is null find nothing.
    """
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return spread.join(copies, [key, "_salt"], "left").drop("_salt")


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The same join, without a shuffle of ``rows`` where the saved ``table`` is small."""
    table = cut_lineage(table)
    sent = small(table)
    return spread_join(rows, table, key) if sent is None else rows.join(sent, key, "left")


def with_group_min(rows: DataFrame, key: str, value: str, out: str, salts: int = SALTS) -> DataFrame:
    """Add ``out``, the smallest ``value`` among the rows of each ``key``."""
    return spread_join(rows, rows.groupBy(key).agg(F.min(value).alias(out)), key, salts)


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``, where the
    component is the smallest node that can be reached.

    Alternates two star steps until nothing changes: each node hands its
    larger neighbours to its smallest neighbour, then its smaller ones too.
    The number of links never grows and the rounds grow with the logarithm of
    the longest chain. Every round ends in a checkpoint, so a lost executor
    costs one round at most. Links with a null end are ignored.
    """
    edges = cut_lineage(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    before = None
    for _ in range(max_rounds):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        large = (
            with_group_min(both, "u", "v", "m")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
            .distinct()
        )
        small = with_group_min(large, "hi", "lo", "m")
        edges = cut_lineage(
            small.select(
                F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
            )
            .select("e.hi", "e.lo")
            .where(F.col("hi") != F.col("lo"))
            .distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
