"""Feature vectors, standard scaling and the seeded stratified split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The thirty card features in table order: Time, V1..V28, Amount.
CARD_FEATURES = ["Time", *[f"V{i}" for i in range(1, 29)], "Amount"]
CARD_KEY = "row_id"
CARD_LABEL = "Class"


def usable(c: Column) -> Column:
    """The value when it is neither null nor NaN, else null."""
    return F.when(~F.isnan(c), c)


def assemble_features(df: DataFrame, key: str, label: str, cols: list[str] | None = None) -> DataFrame:
    """``key, features, label``: every column but key and label, in table
    order, as an ``array<double>`` (null and NaN kept)."""
    cols = cols if cols is not None else [c for c in df.columns if c not in (key, label)]
    return df.select(
        key,
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(label).alias("label"),
    )


def has_complete_features(cols: list[str]) -> Column:
    """True when no feature is null or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def fit_scaler(df: DataFrame, cols: list[str]) -> DataFrame:
    """Scaler parameters: ``position, feature, count, mean, scale``.

    Over values that are neither null nor NaN, ``mean`` and the population
    deviation; a constant column gets scale 1. One aggregation pass with
    per-task partial sums, returning one row per feature.
    """
    stats = df.agg(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("feature"),
                F.count(usable(F.col(c))).alias("count"),
                F.avg(usable(F.col(c))).alias("mean"),
                F.stddev_pop(usable(F.col(c))).alias("sd"),
            ).alias(f"_p{i}")
            for i, c in enumerate(cols)
        ]
    )
    long = stats.select(F.explode(F.array(*[F.col(f"_p{i}") for i in range(len(cols))])).alias("p"))
    return long.select(
        F.col("p.position").cast("int").alias("position"),
        "p.feature",
        "p.count",
        "p.mean",
        F.when(F.col("p.sd") == 0, F.lit(1.0)).otherwise(F.col("p.sd")).alias("scale"),
    )


def scaler_terms(params: DataFrame) -> list[tuple[str, float, float]]:
    """The parameter table as ``(feature, mean, scale)`` in position order.

    A scaler has one row per feature, a size fixed by the schema, so it is
    read to the driver and folded into the plan as literals.
    """
    rows = params.select("position", "feature", "mean", "scale").orderBy("position").collect()
    return [(r["feature"], float(r["mean"]) if r["mean"] is not None else float("nan"), float(r["scale"])) for r in rows]


def scaled_vector(terms: list[tuple[str, float, float]]) -> Column:
    """``array((x_i - mean_i) / scale_i)`` in position order; null stays
    null and NaN stays NaN."""
    return F.array(*[((F.col(f).cast("double") - F.lit(m)) / F.lit(s)) for f, m, s in terms])


def apply_scaler(df: DataFrame, params: DataFrame, key: str, label: str) -> DataFrame:
    """``key, features, label`` with the scaled vector."""
    terms = scaler_terms(params)
    return df.select(key, scaled_vector(terms).alias("features"), F.col(label).alias("label"))


def standardize_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace ``cols`` by ``(x - mean) / sd`` (population deviation over
    non-null, non-NaN values; 0 treated as 1), keeping other columns.

    The one-row statistics table is broadcast next to the data; its size is
    fixed by the number of columns.
    """
    stats = df.agg(
        *[F.avg(usable(F.col(c))).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(usable(F.col(c))).alias(f"_s{i}") for i, c in enumerate(cols)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in df.columns:
        if c in cols:
            i = cols.index(c)
            sd = F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}"))
            out.append(((F.col(c) - F.col(f"_m{i}")) / sd).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# --- seeded stratified split -------------------------------------------------

# Rows are ordered within a class by a seeded 64-bit hash of the key; the top
# BUCKET_BITS bits of the hash give range buckets whose counts locate, per
# class, the one bucket that straddles the test quota. Only that bucket's
# rows are ranked one by one, so no task ever sorts a whole class.
BUCKET_BITS = 16
# The product of two row counts outgrows 64 bits at a few billion rows.
TIMES = "cast(_t as decimal(19, 0)) * cast(_nc as decimal(18, 0))"


def _seeded_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class quotas.

    ``t = ceil(test_fraction * n)`` test rows; class ``c`` first gets
    ``floor(t n_c / n)``, and the rows still missing go one each to the
    classes with the largest remainders (ties to the smaller label). Within a
    class the test rows are those with the smallest seeded hash of ``key``
    (ties by key), so reruns and any partitioning give the same split. A
    class with a single row raises an error when the plan runs.
    """
    h = _seeded_hash(F.col(key), seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))

    bucket_counts = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    class_counts = bucket_counts.groupBy(label).agg(F.sum("_cnt").alias("_nc"))
    everything = Window.partitionBy()
    quotas = (
        class_counts.withColumn("_n", F.sum("_nc").over(everything))
        .withColumn("_t", F.ceil(F.col("_n") * F.lit(test_fraction)))
        # floor(t n_c / n) and its remainder in integer arithmetic, so equal
        # remainders compare equal and ties go to the smaller label
        .withColumn("_base", F.expr(f"({TIMES}) div _n").cast("bigint"))
        .withColumn("_rem", F.expr(f"pmod({TIMES}, _n)"))
        .withColumn("_missing", F.col("_t") - F.sum("_base").over(everything))
        .withColumn("_order", F.row_number().over(Window.orderBy(F.col("_rem").desc(), F.col(label).asc())))
        .withColumn(
            "_quota",
            F.when(F.col("_nc") < 2, F.raise_error(F.concat(F.lit("stratified split: class with one row: "), F.col(label).cast("string"))))
            .otherwise(F.col("_base") + F.when(F.col("_order") <= F.col("_missing"), 1).otherwise(0))
            .cast("bigint"),
        )
        .select(label, "_quota")
    )
    by_bucket = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    decisions = (
        bucket_counts.join(quotas, on=label)
        .withColumn("_before", F.coalesce(F.sum("_cnt").over(by_bucket), F.lit(0)))
        .withColumn(
            "_state",
            F.when(F.col("_before") + F.col("_cnt") <= F.col("_quota"), F.lit("test"))
            .when(F.col("_before") >= F.col("_quota"), F.lit("train"))
            .otherwise(F.lit("boundary")),
        )
        .withColumn("_need", F.col("_quota") - F.col("_before"))
        .select(label, "_b", "_state", "_need")
    )
    tagged = keyed.join(decisions, on=[label, "_b"], how="inner")
    settled = tagged.where(F.col("_state") != "boundary").withColumn("split", F.col("_state"))
    rank = Window.partitionBy(label, "_b").orderBy("_h", key)
    boundary = (
        tagged.where(F.col("_state") == "boundary")
        .withColumn("_rn", F.row_number().over(rank))
        .withColumn("split", F.when(F.col("_rn") <= F.col("_need"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_rn")
    )
    return settled.unionByName(boundary).drop("_h", "_b", "_state", "_need")


def normal_rows(df: DataFrame, label: str, normal_value: int = 0) -> DataFrame:
    """Rows with the normal label, the only rows detectors learn from."""
    return df.where(F.col(label) == F.lit(normal_value))
