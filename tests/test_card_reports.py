"""Scaling, stored detectors and the card feed, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txscore.operators import one_class
from txscore.operators.features import CARD_FEATURES, scaler_terms
from txscore.plans import cards, detectors, training
from txscore.sources.card_csv import CARD_CSV_SCHEMA
from txscore.streaming import card_feed, monitor


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/card_tx.parquet").toPandas().set_index("row_id")


@pytest.fixture(scope="module")
def scaler(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/scaler_params.parquet").toPandas().sort_values("position")


def test_feature_vectors_and_scaling(spark, odd_dir, table, scaler):
    values = table[CARD_FEATURES].astype(float)
    same = lambda row, want: np.testing.assert_allclose(np.array(row.features, dtype=float), want.to_numpy(), rtol=1e-9, equal_nan=True)
    for row in cards.assemble_card_features(spark, odd_dir).collect():
        same(row, values.loc[row.row_id])
    scaled = (values[scaler.feature] - scaler["mean"].to_numpy()) / scaler["scale"].to_numpy()
    for row in cards.apply_card_scaler(spark, odd_dir).collect():
        same(row, scaled.loc[row.row_id])


def test_fitted_scaler(spark, odd_dir, table):
    for row in cards.fit_card_scaler(spark, odd_dir).collect():
        values = table[row.feature].dropna()
        assert row["count"] == len(values)
        assert row["mean"] == pytest.approx(values.mean())
        assert row.scale == pytest.approx(values.std(ddof=0) or 1.0)


def test_normal_training_rows_are_class_0_of_the_training_part(spark, odd_dir, table):
    split = {r.row_id: r.split for r in cards.stratified_card_split(spark, odd_dir).collect()}
    found = {r.row_id for r in cards.normal_training_rows(spark, odd_dir).select("row_id").collect()}
    assert found == {i for i in table.index[table.Class == 0] if split[i] == "train"}


def test_detector_flags_and_explanations(spark, odd_dir, table, scaler):
    both = {r.row_id: r for r in detectors.score_card_rows_with_detectors(spark, odd_dir).collect()}
    errors = {r.row_id: r.error for r in detectors.card_reconstruction_errors(spark, odd_dir).collect()}
    normal = sorted(e for i, e in errors.items() if e is not None and table.Class[i] == 0)
    cut = np.quantile(normal, 0.95)
    flagged = {i for i, e in errors.items() if e is not None and e > cut}
    assert {i for i, r in both.items() if r.ae_flag == 1} == flagged
    assert {r.row_id for r in detectors.autoencoder_flags_given_weights(spark, odd_dir).where("prediction = 1").collect()} == flagged
    approximate = detectors.approx_error_threshold(spark, odd_dir).first()
    assert approximate.n == len(normal) and abs(np.searchsorted(normal, approximate.cut) - 0.95 * len(normal)) <= 1 + 0.001 * len(normal)

    explained = {}
    for r in detectors.explain_autoencoder_flags(spark, odd_dir).collect():
        explained.setdefault(r.row_id, {})[r.rank] = r
    assert set(explained) == flagged
    rebuilt = {r.row_id: r for r in detectors.reconstruct_card_rows(spark, odd_dir).collect() if r.row_id in flagged}
    for row_id, ranks in explained.items():
        output = np.array(rebuilt[row_id].reconstruction)
        parts = (np.array(rebuilt[row_id].scaled) - output) ** 2
        for rank, i in enumerate(np.argsort(-parts, kind="stable")[:3], 1):
            row, term = ranks[rank], scaler.iloc[i]
            assert row.feature == term.feature and row.value == table[term.feature][row_id]
            assert row.expected == pytest.approx(output[i] * term["scale"] + term["mean"])
            assert row.share == pytest.approx(parts[i] / parts.sum())


def test_card_feed_scores_each_line_once_across_a_restart(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/card_csv.parquet")
    forest, network = detectors.stored_forest(spark, odd_dir), detectors.stored_network(spark, odd_dir)
    terms = scaler_terms(spark.read.parquet(f"{odd_dir}/scaler_params.parquet"))
    source, sink = str(tmp_path / "in"), str(tmp_path / "scored")
    for part in (1, 0):
        lines.where(F.col("line_no") % 2 == part).write.mode("append").parquet(source)
        scored = card_feed.score_lines(card_feed.read_line_stream(spark, source), terms, forest, network, 0.5, None)
        monitor.start_feed(scored, "scored", sink, str(tmp_path / "ck"), every=None).awaitTermination()
        alerts = card_feed.suspected_fraud(spark, sink)
        monitor.start_feed(alerts, "alerts", str(tmp_path / "alerts"), str(tmp_path / "ck2"), every=None).awaitTermination()
    rows = spark.read.parquet(sink).collect()
    valid = cards.read_card_csv(spark, odd_dir).collect()
    assert sorted(r.line_no for r in rows) == sorted(r.line_no for r in valid)
    missing = {r.line_no for r in valid if any(r[c] is None for c in CARD_CSV_SCHEMA.fieldNames())}
    assert {r.line_no for r in rows if r.forest_score is None} == missing
    assert all(r.forest_flag == int((r.forest_score or 0) > 0.5) and r.ae_flag == 0 for r in rows)
    assert sorted(r.line_no for r in spark.read.parquet(str(tmp_path / "alerts")).collect()) == sorted(r.line_no for r in rows if r.forest_flag)


def test_one_class_weights_are_optimal():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 4))
    k = one_class.kernel(points, points, 0.25)
    w = one_class.solve_weights(k, nu=0.5, steps=5000, tolerance=1e-12)
    cap = 1 / 150
    value = k @ w
    inner = (w > cap * 1e-4) & (w < cap * (1 - 1e-4))
    assert w.sum() == pytest.approx(1) and w.min() >= 0 and w.max() <= cap * (1 + 1e-9)
    # Points at the margin share one value; full weights lie outside it, zero weights inside.
    margin = value[inner].mean()
    assert np.abs(value[inner] - margin).max() < 1e-4
    assert value[w <= cap * 1e-4].min() > margin - 1e-4 and value[w >= cap * (1 - 1e-4)].max() < margin + 1e-4
    quick = k @ one_class.solve_weights(k, nu=0.5)
    ranks = [np.argsort(np.argsort(v)) for v in (value, quick)]
    assert np.corrcoef(ranks)[0, 1] > 0.999


def test_one_class_flags(spark, odd_dir, table):
    found = {r.row_id: r for r in training.one_class_svm_test_flags(spark, odd_dir).collect()}
    rows, _ = training.prepare(training.complete_cards(spark, odd_dir))
    test = {r.row_id: tuple(r.features) for r in rows.where("split = 'test'").collect()}
    assert set(found) == set(test)
    assert all(r.label == table.Class[i] and r.prediction in (0, 1) for i, r in found.items())
    size = {i: np.square(x).sum() for i, x in test.items()}
    far, near = max(size, key=size.get), min(size, key=size.get)
    assert found[far].score > found[near].score


def test_one_class_scores_of_equal_and_incomplete_rows(spark):
    model = spark.createDataFrame([(0.5, [0.0, 1.0]), (0.5, [1.0, 0.3])], "weight double, point array<double>")
    rows = [(i, [0.1, 0.7], 0) for i in range(301)] + [(900, [None, 1.0], 1)]
    df = spark.createDataFrame(rows, "row_id bigint, features array<double>, label int")
    scores = {r.row_id: r.score for r in one_class.one_class_scores(df, model, 0.5, width=2).collect()}
    assert scores.pop(900) is None and len(set(scores.values())) == 1
