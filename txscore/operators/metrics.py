"""Classification reports, percentile cuts and running rates.

Reports are built from the confusion counts, a table with at most
``classes^2`` rows, so every step after the first aggregate is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.operators.ordered import exact_percentile, running_sums


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class in the union of labels and predictions: precision, recall,
    F1 and support; an undefined ratio is 0."""
    confusion = df.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    per_class = confusion.select(
        F.explode(
            F.array(
                F.struct(F.col("_l").alias("class"), F.col("_n").alias("actual"), F.lit(0).cast("bigint").alias("predicted"),
                         F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(0).cast("bigint").alias("tp")),
                F.struct(F.col("_p").alias("class"), F.lit(0).cast("bigint").alias("actual"), F.col("_n").alias("predicted"),
                         F.lit(0).cast("bigint").alias("tp")),
            )
        ).alias("e")
    ).groupBy(F.col("e.class").alias("class")).agg(
        F.sum("e.actual").alias("support"), F.sum("e.predicted").alias("predicted"), F.sum("e.tp").alias("tp")
    )
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return per_class.select(
        F.col("class").cast("int").alias("class"),
        p.alias("precision"),
        r.alias("recall"),
        _ratio(F.lit(2.0) * p * r, p + r).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        "tp",
    )


def overall_metrics(per_class: DataFrame) -> DataFrame:
    """Accuracy, macro and support-weighted averages, and total support."""
    total = F.sum("support")
    return per_class.agg(
        _ratio(F.sum("tp"), total).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("weighted_precision"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("weighted_recall"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("weighted_f1"),
        total.cast("bigint").alias("support"),
    )


def report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``class, precision, recall, f1, support``."""
    return class_metrics(df, label, prediction).drop("tp")


def percentile_threshold(df: DataFrame, score: str, q: float) -> DataFrame:
    """One row ``cut, n``: the exact percentile of non-null scores,
    interpolated linearly at ``q (n - 1)``; see ``exact_percentile`` for
    how it avoids holding every distinct score in one buffer."""
    return exact_percentile(df, score, q)


def approx_percentile_threshold(df: DataFrame, score: str, q: float, rank_error: float) -> DataFrame:
    """One row ``cut, n``: a present value within ``rank_error * n`` ranks of
    ``q n``, from a fixed-size mergeable sketch; ``n`` is exact."""
    s = F.col(score)
    accuracy = int(round(1.0 / rank_error)) * 2
    return df.where(s.isNotNull()).agg(
        F.percentile_approx(s, q, accuracy).alias("cut"), F.count(F.lit(1)).alias("n")
    )


def running_rate(df: DataFrame, order: str, flag: str) -> DataFrame:
    """Add ``running_pct``: ``100 * (flags up to this row) / (rows up to
    this row)`` in ``order``."""
    sums = running_sums(df.withColumn("_one", F.lit(1)), order, ["_one", flag])
    rate = F.lit(100.0) * F.col(f"{flag}_upto") / F.col("_one_upto")
    return sums.withColumn("running_pct", rate).drop("_one", "_one_upto", f"{flag}_upto")


def ranking_quality(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """One row ``positives, negatives, roc_auc, average_precision``: how well
    ``score`` ranks the rows where ``positive`` holds above all others.

    Rows without a score (null or NaN) are left out. Equal scores are counted
    first, so the rows of a common score never meet in one task, and they enter
    both measures together: in the ROC area a tied pair counts one half. A
    measure is null where it is undefined.
    """
    hit = F.coalesce(positive, F.lit(False))
    present = df.where(F.col(score).isNotNull() & ~F.isnan(score))
    counts = present.groupBy(F.col(score).alias("score")).agg(F.count_if(hit).alias("pos"), F.count_if(~hit).alias("neg"))
    sums = running_sums(counts, "score", ["pos", "neg"])
    totals = sums.agg(F.coalesce(F.max("pos_upto"), F.lit(0)).alias("positives"), F.coalesce(F.max("neg_upto"), F.lit(0)).alias("negatives"))
    pos = F.col("pos").cast("double")
    pos_from = F.col("positives") - F.col("pos_upto") + F.col("pos")
    neg_from = F.col("negatives") - F.col("neg_upto") + F.col("neg")
    parts = sums.crossJoin(F.broadcast(totals)).agg(
        F.sum(pos * (F.col("neg_upto") - F.col("neg") / 2)).alias("_won"),
        F.sum(pos * pos_from / (pos_from + neg_from)).alias("_precision"),
    )
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return totals.crossJoin(parts).select(
        "positives", "negatives", F.try_divide("_won", p * n).alias("roc_auc"), F.try_divide("_precision", p).alias("average_precision")
    )
