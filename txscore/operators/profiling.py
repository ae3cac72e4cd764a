"""Table profiles: overview, summaries, missing values, class shares,
histograms, previews and flag totals.

Each profile is one aggregation pass whose partial aggregates are merged
across tasks; only the small result reaches the caller. Wide tables are
turned long with ``unpivot`` after aggregation, never before, so the scan is
read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscore.operators.ordered import running_sums

_FLOATING = (T.DoubleType, T.FloatType)


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null, so it counts as missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def table_overview(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, Spark type name and the
    count of values that are neither null nor NaN; ``rows`` and ``columns``
    repeat on every row."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(present(df, c)).alias(f"_nm{i}") for i, c in enumerate(cols)],
    )
    meta = [
        (i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)
    ]
    long = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(name).alias("column"),
                        F.lit(typ).alias("type"),
                        F.col(f"_nm{i}").alias("non_missing"),
                    )
                    for i, name, typ in meta
                ]
            )
        ).alias("c"),
    )
    return long.select(
        "c.position",
        "c.column",
        "c.type",
        "c.non_missing",
        F.col("_rows").alias("rows"),
        F.lit(len(cols)).alias("columns"),
    )


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column over
    values that are neither null nor NaN.

    ``exact`` quartiles interpolate linearly at ``q (n - 1)``; they come
    from ``ordered.exact_quantiles`` (a sketch brackets each quartile, and
    only the distinct values inside the brackets are ranked), so no buffer holds every
    distinct value. ``exact=False`` uses the mergeable ``percentile_approx``
    sketch with relative rank error ``1 / accuracy``.
    """
    cols = cols if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = present(df, c).cast("double")
        fields = [
            F.lit(c).alias("column"),
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ]
        if not exact:
            fields.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"))
        aggs.append(F.struct(*fields).alias(f"_s{i}"))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("s")).select("s.*")
    if exact:
        from txscore.operators.ordered import exact_quantiles

        # the summary has one row per column; its counts size the quantile
        # passes, which read the input again
        summary = long.collect()
        long = df.sparkSession.createDataFrame(summary, long.schema)
        sizes = {r["column"]: int(r["count"]) for r in summary}
        quartiles = (
            exact_quantiles(df, cols, [0.25, 0.5, 0.75], sizes)
            .groupBy("column")
            .agg(
                F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
                F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
                F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
            )
        )
        long = long.join(F.broadcast(quartiles), on="column", how="left")
    else:
        long = long.select(
            "*", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
        )
    return long.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quartiles(df: DataFrame, cols: list[str] | None = None, rank_error: float = 0.01) -> DataFrame:
    """Quartiles within ``rank_error * n`` ranks, from mergeable sketches.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task whose
    size depends on the accuracy, not on the data, so this scales to any
    table. Counts are exact.
    """
    accuracy = int(max(1, round(1.0 / rank_error))) * 2
    return describe_numeric(df, cols, exact=False, accuracy=accuracy).select(
        "column", "count", "p25", "p50", "p75"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column; NaN counts as missing."""
    cols = df.columns
    wide = df.agg(
        *[F.count_if(present(df, c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("m")
    ).select("m.column", "m.missing")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each non-null label, ranked most frequent first
    (ties to the smaller label). The number of labels is small, so the
    ranking window runs over an already aggregated table."""
    from pyspark.sql import Window

    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    ranked = Window.orderBy(F.col("rows").desc(), F.col(label).asc())
    return counts.select(
        label,
        "rows",
        (F.col("rows") / F.sum("rows").over(total)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def histogram(df: DataFrame, cols: list[str], bins: int = 100) -> DataFrame:
    """Equal-width histograms from each column's min to max.

    Per column, over values that are neither null nor NaN: ``lo = min`` and
    ``hi = max`` (widened by 0.5 each way when equal), width
    ``w = (hi - lo) / bins``; value ``v`` goes to bin
    ``min(bins - 1, floor((v - lo) / w))``. Every bin is returned, empty ones
    with count 0.

    Plan: one aggregate gives the one-row range table; it is broadcast (one
    row per job, a fixed size) next to the data, bins are computed in the
    scan, and ``groupBy(column, bin)`` is pre-aggregated per task, so at
    most ``len(cols) * bins`` rows per task are shuffled.
    """
    ranges = df.agg(
        *[F.min(present(df, c)).cast("double").alias(f"_min{i}") for i, c in enumerate(cols)],
        *[F.max(present(df, c)).cast("double").alias(f"_max{i}") for i, c in enumerate(cols)],
    )
    # One row: lo and width per column, constant ranges widened by 0.5.
    bounds = []
    for i in range(len(cols)):
        same = F.col(f"_min{i}") == F.col(f"_max{i}")
        lo = F.when(same, F.col(f"_min{i}") - 0.5).otherwise(F.col(f"_min{i}"))
        hi = F.when(same, F.col(f"_max{i}") + 0.5).otherwise(F.col(f"_max{i}"))
        bounds += [lo.alias(f"_lo{i}"), ((hi - lo) / F.lit(bins)).alias(f"_w{i}")]
    range_row = ranges.select(*bounds)

    values = df.select(*[present(df, c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    binned = values.crossJoin(F.broadcast(range_row)).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        # least() skips nulls, so missing values are kept
                        # out explicitly rather than landing in the last bin
                        F.when(
                            F.col(f"_v{i}").isNotNull(),
                            F.least(
                                F.lit(bins - 1),
                                F.floor((F.col(f"_v{i}") - F.col(f"_lo{i}")) / F.col(f"_w{i}")),
                            ),
                        )
                        .cast("int")
                        .alias("bin"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("b")
    ).where(F.col("b.bin").isNotNull())
    counts = binned.groupBy("b.column", "b.bin").agg(F.count(F.lit(1)).alias("count"))

    spark = df.sparkSession
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    per_column = range_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"_lo{i}").alias("lo"),
                        F.col(f"_w{i}").alias("w"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    ).select("r.column", "r.lo", "r.w")
    all_bins = per_column.crossJoin(F.broadcast(bin_ids))
    return all_bins.join(counts, on=["column", "bin"], how="left").select(
        "column",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def class_histogram(df: DataFrame, value: str, label: str, bins: int = 100) -> DataFrame:
    """``label, bin, lower, upper, count, tail_share``: one histogram per class
    over equal-width bins that all classes share.

    ``tail_share`` is the share of the class in this bin or a higher one. Null
    and NaN values don't count; a class without others has no rows.
    """
    x = F.col(value)
    values = df.where(x.isNotNull() & ~F.isnan(x)).select(label, x.alias("_x"))
    same = F.min("_x") == F.max("_x")
    bounds = values.agg(
        F.when(same, F.min("_x") - 0.5).otherwise(F.min("_x")).alias("_lo"),
        F.when(same, F.max("_x") + 0.5).otherwise(F.max("_x")).alias("_hi"),
    ).select("_lo", ((F.col("_hi") - F.col("_lo")) / bins).alias("_w"))
    place = F.least(F.lit(bins - 1), F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))).cast("int")
    counts = values.crossJoin(F.broadcast(bounds)).groupBy(label, place.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    all_bins = counts.select(label).distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    filled = all_bins.join(counts, [label, "bin"], "left").crossJoin(F.broadcast(bounds))
    count = F.coalesce("_n", F.lit(0))
    here_or_higher = Window.partitionBy(label).orderBy(F.desc("bin"))
    return filled.select(
        label,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        count.alias("count"),
        (F.sum(count).over(here_or_higher) / F.sum(count).over(Window.partitionBy(label))).alias("tail_share"),
    )


def feature_drift(history: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    """``feature, history_rows, new_rows, drift``: the largest distance between
    the cumulative distributions of each column in two tables.

    This is the two-sample Kolmogorov-Smirnov statistic: 0 for equal
    distributions, 1 for ranges that don't overlap, null when a side has no
    values. Null and NaN don't count. Equal values are counted before they are
    ordered, so a common value is one row.
    """
    def long(df: DataFrame, is_new: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), present(df, c).cast("double").alias("x")) for c in cols]
        values = df.select(F.explode(F.array(*pairs)).alias("v")).where(F.col("v.x").isNotNull())
        return values.select("v.feature", "v.x", F.lit(1 - is_new).alias("old"), F.lit(is_new).alias("new"))

    counts = long(history, 0).unionByName(long(new, 1)).groupBy("feature", "x").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    sums = running_sums(counts, "x", ["old", "new"], by=["feature"])
    totals = sums.groupBy("feature").agg(F.max("old_upto").alias("history_rows"), F.max("new_upto").alias("new_rows"))
    gap = F.abs(F.try_divide("old_upto", "history_rows") - F.try_divide("new_upto", "new_rows"))
    drift = sums.join(F.broadcast(totals), "feature").groupBy("feature", "history_rows", "new_rows").agg(F.max(gap).alias("drift"))
    features = history.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return features.join(drift, "feature", "left").select(
        "feature", F.coalesce("history_rows", F.lit(0)).alias("history_rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows"), "drift"
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a top-k: each task keeps
    its own ``n`` before the final merge)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def flag_totals(df: DataFrame, flag: str) -> DataFrame:
    """Total rows, flagged rows and their percentage (0 for no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(flag)).alias("anomalies"),
    ).withColumn(
        "anomaly_pct", F.lit(100.0) * F.col("anomalies") / F.greatest(F.col("total"), F.lit(1))
    )
