"""Running values, first rows and exact quantiles of a table of any size.

A running total or maximum in one global order would need one task to see
every row. Instead the rows are dealt to tasks by ranges of that order, each
range runs its own window, and the summaries of the ranges (one row each)
give the contribution of all earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txscore.session import cut_lineage


def range_buckets(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``_bucket``: numbered ranges in ascending ``order_cols``.

    Spark samples the order columns, so the ranges hold about as many rows
    each wherever the values lie. Rows that are equal in all of them share one.
    """
    return cut_lineage(df.repartitionByRange(*order_cols).withColumn("_bucket", F.spark_partition_id()))


def prefix_max_before(df: DataFrame, order_cols: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before
    each row in the order ``order_cols`` (null for the first row)."""
    bucketed = range_buckets(df, order_cols)
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), on="_bucket")
        .withColumn(out, F.greatest(F.col("_before"), F.max(value).over(within)))
        .drop("_bucket", "_before")
    )


def running_sums(df: DataFrame, order: str, values: list[str], by: list[str] | None = None) -> DataFrame:
    """Add ``<value>_upto`` for each of ``values``: its sum over the rows up to
    and including this one in ascending ``order``, within each group ``by``.

    ``order`` must be unique within a group. A group may be of any size: its
    rows are summed by ranges, and the totals of earlier ranges are added.
    """
    by = by or []
    bucketed = range_buckets(df, [*by, order])
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*by, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_b_{v}") for v in values])
    within = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = bucketed.join(F.broadcast(before), on=[*by, "_bucket"])
    upto = {f"{v}_upto": F.col(f"_b_{v}") + F.sum(v).over(within) for v in values}
    return summed.withColumns(upto).drop("_bucket", *[f"_b_{v}" for v in values])


def flag_first_k(df: DataFrame, order: Column, tie: str, k: int | DataFrame) -> DataFrame:
    """Add ``_first``: true for the ``k`` rows first in ascending ``order``
    (ties broken by ``tie``), where ``k`` may be a number or a one-row
    DataFrame with column ``k``.

    Each row's rank is its rank in its range plus the rows of earlier ranges,
    so ``k`` may grow with the table.
    """
    k_table = k if isinstance(k, DataFrame) else df.sparkSession.range(1).select(F.lit(int(k)).cast("bigint").alias("k"))
    bucketed = range_buckets(df.withColumn("_o", order.cast("double")), ["_o", tie])
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_o", tie))
    ranked = bucketed.join(F.broadcast(offsets.crossJoin(k_table)), on="_bucket")
    return ranked.withColumn("_first", F.col("_before") + rank <= F.col("k")).drop("_o", "_bucket", "_before", "k")


# Rows that may lie strictly inside a bracket when its distinct values are ranked.
INSIDE_ROWS = 100_000
SKETCH_ACCURACY = 10_000


@dataclass
class Bracket:
    """Where one quantile of one column lies: between ``low`` and ``high``,
    whose ranks hold the wanted ``first`` and ``last`` ones."""

    column: str
    q: float
    rows: int
    low: float | None = None
    high: float | None = None
    below: int = 0  # rows under low
    upto_low: int = 0  # rows up to low
    inside: int = 0  # rows strictly between
    margin: float = 3.0 / SKETCH_ACCURACY

    def __post_init__(self) -> None:
        self.first = int(self.q * (self.rows - 1))
        self.last = min(self.first + 1, self.rows - 1)
        self.share = self.q * (self.rows - 1) - self.first
        self.inside = self.rows

    def interior(self) -> Column:
        x = F.col(self.column)
        return x if self.low is None else F.when((x > self.low) & (x < self.high), x)

    def points(self) -> list[float]:
        """Shares of the rows inside that lie safely before and after the wanted ranks."""
        before = (self.first - self.upto_low) / self.inside - self.margin
        after = (self.last + 1 - self.upto_low) / self.inside + self.margin
        return [min(1.0, max(0.0, before)), min(1.0, max(0.0, after))]


def count_places(pairs: DataFrame, edges: dict[str, list[float]]) -> dict[tuple[str, float], tuple[int, int]]:
    """For each ascending edge of each column, the values of ``pairs(column, x)``
    below it and up to it.

    A value's place is the number of edges it exceeds plus the number it reaches,
    so one small aggregate counts all edges of all columns.
    """
    table = pairs.sparkSession.createDataFrame(list(edges.items()), "column string, edges array<double>")
    with_edges = pairs.join(F.broadcast(table), "column")
    passed = F.aggregate("edges", F.lit(0), lambda n, e: n + (F.col("x") > e).cast("int") + (F.col("x") >= e).cast("int"))
    found: dict[str, list[tuple[int, int]]] = {c: [] for c in edges}
    for column, place, n in with_edges.groupBy("column", passed.alias("place")).agg(F.count(F.lit(1))).collect():
        found[column].append((place, n))
    upto = lambda c, last: sum(n for place, n in found[c] if place <= last)
    return {(c, e): (upto(c, 2 * i), upto(c, 2 * i + 1)) for c, es in edges.items() for i, e in enumerate(es)}


def narrow(values: DataFrame, pairs: DataFrame, brackets: list[Bracket]) -> None:
    """Narrow each bracket to a few thousandths of the rows inside it, in two passes for all."""
    groups: dict[tuple, list[Bracket]] = {}
    for b in brackets:
        groups.setdefault((b.column, b.low, b.high), []).append(b)
    sketches = [F.percentile_approx(g[0].interior(), [p for b in g for p in b.points()], SKETCH_ACCURACY) for g in groups.values()]
    sketched = values.agg(*[s.alias(f"s{i}") for i, s in enumerate(sketches)]).first()
    asked = []
    for found, group in zip(sketched, groups.values()):
        for i, b in enumerate(group):
            # A wanted rank that falls on an edge keeps this edge.
            low = b.low if b.low is not None and b.first < b.upto_low else found[2 * i]
            high = b.high if b.high is not None and b.last >= b.upto_low + b.inside else found[2 * i + 1]
            asked.append((b, low, high))
    edges: dict[str, list[float]] = {}
    for b, low, high in asked:
        edges[b.column] = sorted({*edges.get(b.column, []), low, high})
    places = count_places(pairs, edges)
    for b, low, high in asked:
        (below, upto_low), (before_high, upto_high) = places[b.column, low], places[b.column, high]
        if below <= b.first and b.last < upto_high:
            b.low, b.high, b.below, b.upto_low, b.inside = low, high, below, upto_low, max(0, before_high - upto_low)
        else:
            b.margin *= 8  # the sketch was less exact than promised


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float], sizes: dict[str, int] | None = None) -> DataFrame:
    """``column, q, value``: exact quantiles of many columns at once,
    interpolated linearly at position ``q (n - 1)`` of the sorted values.

    Nulls and NaN don't count, and a column without other values has no rows.
    Sketches narrow each quantile down to a bracket of few rows, with all rows
    below it counted. Then equal values are counted before any are sorted, so
    that only the distinct values of a bracket are ranked, however often each
    occurs. The table is read a few times and never written or shuffled.

    ``sizes`` (non-missing count per column), when the caller already has
    them, saves the counting pass.
    """
    spark = df.sparkSession
    number = lambda c: F.col(c).cast("double")
    values = df.select(*[F.when(~F.isnan(number(c)), number(c)).alias(c) for c in cols])
    if sizes is None:
        sizes = values.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    brackets = [Bracket(c, float(q), int(sizes[c])) for c in cols if sizes.get(c) for q in qs]
    if not brackets:
        return spark.createDataFrame([], "column string, q double, value double")
    listed = [F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in dict.fromkeys(b.column for b in brackets)]
    pairs = values.select(F.explode(F.array(*listed)).alias("v")).select("v.column", "v.x").where(F.col("x").isNotNull())
    wide = brackets
    while wide:
        narrow(values, pairs, wide)
        wide = [b for b in wide if b.low is None or b.inside > INSIDE_ROWS]

    wanted = spark.createDataFrame(
        [(i, b.column, b.q, b.low, b.high, b.below, b.first, b.last, b.share) for i, b in enumerate(brackets)],
        "id int, column string, q double, low double, high double, below long, first long, last long, share double",
    )
    inside = pairs.join(F.broadcast(wanted.select("id", "column", "low", "high")), "column").where(F.col("x").between(F.col("low"), F.col("high")))
    counts = inside.groupBy("id", "x").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("id").orderBy("x"))
    ranked = counts.join(F.broadcast(wanted), "id").withColumn("upto", upto)
    at = lambda rank: F.min(F.when(F.col("upto") > F.col(rank), F.col("x")))
    found = ranked.groupBy("column", "q", "share").agg(at("first").alias("a"), at("last").alias("b"))
    between = F.when((F.col("share") == 0) | (F.col("a") == F.col("b")), F.col("a")).otherwise(F.col("a") + F.col("share") * (F.col("b") - F.col("a")))
    return found.select("column", "q", between.alias("value"))


def exact_percentile(df: DataFrame, value: str, q: float) -> DataFrame:
    """One row ``cut, n``: the ``q`` percentile of the values that are neither
    null nor NaN, as by ``exact_quantiles``, and their number.

    The values are saved first, so that a costly score is computed once.
    """
    x = F.col(value).cast("double")
    values = cut_lineage(df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x)))
    n = values.count()
    if n == 0:
        return df.sparkSession.createDataFrame([(None, 0)], "cut double, n bigint")
    return exact_quantiles(values, ["x"], [q], {"x": n}).select(F.col("value").alias("cut"), F.lit(n).cast("bigint").alias("n"))
