import pytest
from pyspark.sql import functions as F

from txscore.operators import features as feat


def labelled(spark, counts):
    rows = []
    k = 0
    for label, n in counts.items():
        for _ in range(n):
            rows.append((k, label))
            k += 1
    return spark.createDataFrame(rows, "row_id long, Class int")


def test_class_quotas_are_exact(spark):
    split = feat.stratified_split(labelled(spark, {0: 90, 1: 10}), "row_id", "Class")
    got = {(r.split, r.Class): r["count"] for r in split.groupBy("split", "Class").count().collect()}
    assert got == {("test", 0): 18, ("test", 1): 2, ("train", 0): 72, ("train", 1): 8}


def test_largest_remainders_and_total(spark):
    counts = {0: 497, 1: 3, 2: 7}
    split = feat.stratified_split(labelled(spark, counts), "row_id", "Class")
    test = {r.Class: r["count"] for r in split.where("split = 'test'").groupBy("Class").count().collect()}
    n = sum(counts.values())
    t = -(-n * 2 // 10)
    assert sum(test.values()) == t
    base = {c: (t * m) // n for c, m in counts.items()}
    rem = sorted(counts, key=lambda c: (-(t * counts[c] / n - base[c]), c))
    for c in rem[: t - sum(base.values())]:
        base[c] += 1
    assert test == base


def test_split_is_the_smallest_hashes_and_ignores_partitioning(spark):
    df = labelled(spark, {0: 3000, 1: 40})
    a = feat.stratified_split(df, "row_id", "Class").select("row_id", "split")
    b = feat.stratified_split(df.repartition(7), "row_id", "Class").select("row_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    hashed = df.withColumn("h", F.xxhash64(F.lit(42).cast("bigint"), F.col("row_id"))).collect()
    test_ids = {r.row_id for r in a.where("split = 'test'").collect()}
    for label, quota in ((0, 600), (1, 8)):
        # test rows come first in unsigned 64-bit hash order
        rows = sorted((r.h & 0xFFFFFFFFFFFFFFFF, r.row_id) for r in hashed if r.Class == label)
        assert {rid for _, rid in rows[:quota]} == {rid for rid in test_ids if rid in {x for _, x in rows}}


def test_one_row_class_is_an_error(spark):
    with pytest.raises(Exception):
        feat.stratified_split(labelled(spark, {0: 20, 1: 1}), "row_id", "Class").collect()
