"""Tree samples, the tuned forest and the fraud classifier; reports on a consumer's lag."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from txscore.operators import forest, logistic
from txscore.plans import training
from txscore.sources.tables import read_table


def test_each_tree_draws_from_the_whole_table(spark):
    n, trees, size = 3000, 40, 50
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(n)], "row_id long, features array<double>")
    drawn = defaultdict(set)
    for r in forest.tree_samples(rows.repartition(5), "row_id", trees, size, n, 7).collect():
        drawn[r.tree_id].add(r.row_id)
    again = Counter((r.tree_id, r.row_id) for r in forest.tree_samples(rows, "row_id", trees, size, n, 7).collect())
    assert sorted(drawn) == list(range(trees)) and {len(s) for s in drawn.values()} == {size}
    assert set(again) == {(t, i) for t, s in drawn.items() for i in s} and set(again.values()) == {1}
    # 2,000 independent draws from 3,000 rows meet about 1,460 different ones.
    assert 1300 < len(set().union(*drawn.values())) < 1600
    assert abs(np.mean([i for s in drawn.values() for i in s]) - n / 2) < 5 * n / 12**0.5 / 2000**0.5


def test_few_rows_are_all_drawn(spark):
    rows = spark.createDataFrame([(i, [1.0]) for i in range(9)], "row_id long, features array<double>")
    assert forest.tree_samples(rows, "row_id", 3, 9, 9, 1).count() == 27


def test_logistic_regression_reaches_the_minimum(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(800, 3))
    y = x @ [2.0, -1.0, 0.0] + draw.logistic(size=800) > 1
    rows = spark.createDataFrame([(list(map(float, a)), bool(b)) for a, b in zip(x, y)], "features array<double>, positive boolean")
    model = sorted(map(tuple, logistic.fit_logistic(rows, 3, 0.005).collect()))
    w = np.array([v for _, v in model])
    sign = np.where(y, 1.0, -1.0)
    miss = 1 / (1 + np.exp(sign * (x @ w[:3] + w[3])))
    assert np.abs(-(sign * miss) @ x / 800 + 0.01 * w[:3]).max() < 1e-8 and abs((sign * miss).mean()) < 1e-8
    nothing = logistic.fit_logistic(rows.limit(0), 3, 0.005).collect()
    assert [r.weight for r in nothing] == [0.0] * 4


def test_new_lines_get_the_probability_of_an_exact_fit(spark, small_dir):
    frame = read_table(spark, small_dir, "card_tx").toPandas().dropna()
    x, y = frame.drop(columns=["row_id", "Class"]).to_numpy(), np.where(frame.Class == 1, 1.0, -1.0)
    mean, scale = x.mean(0), x.std(0)
    x, w = np.hstack([(x - mean) / scale, np.ones((len(x), 1))]), np.zeros(31)
    penalty = np.array([0.01] * 30 + [0.0])
    for _ in range(40):
        p = 1 / (1 + np.exp(y * (x @ w)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + np.diag(penalty), x.T @ (-y * p) / len(x) + penalty * w)
    lines = {r.line_no: r for r in training.read_card_csv(spark, small_dir).collect()}
    got = training.train_fraud_classifier(spark, small_dir).collect()
    assert len(got) == len(lines)
    for r in got:
        values = [lines[r.line_no][c] for c in training.CARD_FEATURES]
        if None in values:
            assert r.probability is None
        else:
            assert r.probability == pytest.approx(1 / (1 + np.exp(-((np.array(values) - mean) / scale @ w[:30] + w[30]))), rel=1e-4)


def test_tuning_scores_every_complete_row_for_each_size(spark, small_dir):
    got = {r.sample_size: r for r in training.tune_isolation_forest(spark, small_dir).collect()}
    complete = training.complete_cards(spark, small_dir).count()
    assert sorted(got) == [64, 256, 1024] and {r.scored for r in got.values()} == {complete}
    best = max(got.values(), key=lambda r: (r.average_precision, -r.sample_size))
    assert [s for s, r in got.items() if r.best] == [best.sample_size]
    assert all(0.7 < r.roc_auc <= 1 for r in got.values())
