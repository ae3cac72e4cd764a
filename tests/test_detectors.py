import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txscore.operators import autoencoder as ae
from txscore.operators import forest as iforest
from txscore.plans import detectors


def test_average_path_length():
    c = iforest.average_path_length(np.array([1, 2, 256]))
    assert c[0] == 0.0 and c[1] == 1.0 and c[2] == pytest.approx(10.244771, abs=1e-6)


def hand_tree():
    # root splits feature 0 at 0.5; left is a leaf of 3 rows, right splits
    # feature 1 at 2.0 into leaves of 1 and 2 rows
    return {
        "tree_id": 0, "sample_size": 6,
        "feature": [0, -1, 1, -1, -1], "threshold": [0.5, 0.0, 2.0, 0.0, 0.0],
        "left": [1, -1, 3, -1, -1], "right": [2, -1, 4, -1, -1],
        "n_samples": [6, 3, 3, 1, 2], "depth": [0, 1, 1, 2, 2],
    }


def test_hand_built_tree_paths():
    f = iforest.PackedForest([hand_tree()])
    x = np.array([[0.5, 9.0], [0.6, 2.0], [0.6, 2.5]])
    c3 = 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3
    assert f.mean_path(x) == pytest.approx([1 + c3, 2 + 0.0, 2 + 1.0])


def test_score_of_mean_path_equal_to_norm_is_half():
    f = iforest.PackedForest([dict(hand_tree(), sample_size=256)])
    assert f.score(np.array([10.244771]))[0] == pytest.approx(0.5, abs=1e-7)


def brute_force_path(tree, x):
    node = 0
    while tree["feature"][node] >= 0:
        f = tree["feature"][node]
        node = tree["left"][node] if x[f] <= tree["threshold"][node] else tree["right"][node]
    return tree["depth"][node] + iforest.average_path_length(np.array([tree["n_samples"][node]]))[0]


def test_stored_forest_scores_match_row_by_row_traversal(spark, small_dir):
    got = {r.row_id: r for r in detectors.isolation_scores_given_forest(spark, small_dir).collect()}
    trees = pq.read_table(os.path.join(small_dir, "forest_trees.parquet")).to_pylist()
    scaled = {r.row_id: r.features for r in detectors.scaled_cards(spark, small_dir).collect()}
    for row_id, vec in scaled.items():
        if any(v is None or math.isnan(v) for v in vec):
            assert got[row_id].score is None
            continue
        path = np.mean([brute_force_path(t, vec) for t in trees])
        assert got[row_id].mean_path == pytest.approx(path, rel=1e-12)
        assert got[row_id].score == pytest.approx(2 ** (-path / 10.244770920544902), rel=1e-9)


def test_stored_network_matches_plain_numpy(spark, small_dir):
    rows = pq.read_table(os.path.join(small_dir, "ae_layers.parquet")).to_pylist()
    net = ae.DenseNetwork.from_rows(rows)
    assert net.n_parameters == 29 * 30 + 231
    out = {r.row_id: r for r in detectors.reconstruct_card_rows(spark, small_dir).collect()}
    errors = {r.row_id: r.error for r in detectors.card_reconstruction_errors(spark, small_dir).collect()}
    for row_id, r in out.items():
        if r.reconstruction is None:
            assert errors[row_id] is None
            continue
        h = np.array(r.scaled)
        for layer in (1, 2, 3, 4):
            units = sorted((u for u in rows if u["layer"] == layer), key=lambda u: u["unit"])
            h = np.array([u["bias"] + np.dot(u["weights"], h) for u in units])
            if layer < 4:
                h = np.maximum(h, 0)
        assert r.reconstruction == pytest.approx(list(h), rel=1e-9, abs=1e-12)
        assert errors[row_id] == pytest.approx(float(np.mean((np.array(r.scaled) - h) ** 2)), rel=1e-9)


def test_forest_flags_cut_is_the_normal_rows_percentile(spark, small_dir):
    flags = detectors.forest_flags_given_forest(spark, small_dir).collect()
    normal = sorted(r.score for r in flags if r.label == 0 and r.score is not None)
    assert flags[0].cut == pytest.approx(float(np.percentile(normal, 99.9)))
    assert all(r.prediction == int(r.score is not None and r.score > r.cut) for r in flags)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ae.glorot_network(5, (4, 3, 4), 1)
    layers = [(w + 0.01 * rng.standard_normal(w.shape), b + 0.1 * rng.standard_normal(b.shape), a) for w, b, a in net.layers]
    x = rng.standard_normal((8, 5))
    l1 = 1e-2
    _, _, grads = ae.loss_and_gradients(layers, x, l1)
    eps = 1e-6
    for li in range(len(layers)):
        w, b, a = layers[li]
        for idx in [(0, 0), (1, 2)]:
            plus = [(ww.copy(), bb, aa) for ww, bb, aa in layers]
            minus = [(ww.copy(), bb, aa) for ww, bb, aa in layers]
            plus[li][0][idx] += eps
            minus[li][0][idx] -= eps
            num = (ae.loss_and_gradients(plus, x, l1)[0] - ae.loss_and_gradients(minus, x, l1)[0]) / (2 * eps)
            assert grads[li][0][idx] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_grown_trees_are_consistent(spark, small_dir):
    from txscore.plans import training

    forest = training.fit_isolation_forest(spark, small_dir).collect()
    assert sorted(t.tree_id for t in forest) == list(range(100))
    for t in forest:
        assert max(t.depth) <= math.ceil(math.log2(t.sample_size))
        leaves = [i for i, f in enumerate(t.feature) if f < 0]
        assert sum(t.n_samples[i] for i in leaves) == t.sample_size
        for i, f in enumerate(t.feature):
            if f >= 0:
                assert t.n_samples[i] == t.n_samples[t.left[i]] + t.n_samples[t.right[i]]


def test_training_loss_falls(spark, small_dir):
    from txscore.plans import training

    rows, _ = training.prepare(training.complete_cards(spark, small_dir))
    net, history = ae.fit_autoencoder(training.normal_training(rows), "row_id", epochs=30, batch=32)
    losses = [h[1] for h in history]
    assert all(math.isfinite(v) and v > 0 for _, v, w in history for v in (v, w))
    assert losses[-1] < losses[0]
    assert net.n_parameters == 1101


def test_training_over_shards_is_as_good_as_in_one_task(spark, data_root):
    """All rows take part over several tasks, and a rerun gives the same network."""
    from txscore.plans import training

    rows, _ = training.prepare(training.complete_cards(spark, os.path.join(data_root, "sf0.1")))
    normal = training.normal_training(rows).cache()
    assert normal.count() >= 3 * ae.SHARD_ROWS
    net, spread = ae.fit_autoencoder(normal, "row_id", epochs=5)
    again, _ = ae.fit_autoencoder(normal.repartition(7), "row_id", epochs=5)
    _, single = ae.fit_autoencoder(normal, "row_id", epochs=5, shard_rows=10**9)
    assert spread[-1][2] < 1.05 * single[-1][2]
    assert all((a[0] == b[0]).all() for a, b in zip(net.layers, again.layers))


def test_rounds_see_every_row_once_an_epoch(spark, monkeypatch):
    monkeypatch.setattr(ae, "ROUND_STEPS", 2)
    seen = []
    average = ae.average_states
    monkeypatch.setattr(ae, "average_states", lambda trained: seen.append(average(trained)) or seen[-1])
    draw = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, draw.normal(size=30).tolist()) for i in range(900)], "row_id long, features array<double>")
    ae.fit_autoencoder(rows, "row_id", epochs=2, batch=64, validation=0.0, shard_rows=300)
    assert len(seen) > 4 and sum(rows for _, rows, _, _ in seen) == 2 * 900


def test_states_are_packed_and_unpacked():
    net = ae.glorot_network(6, (4, 2), 1)
    layers, moments, _, _ = ae.adam_steps(net.layers, ae.zero_moments(net.layers), 0, np.ones((5, 6)), 5)
    found, found_moments = ae.unpack_state(ae.pack_state(layers, moments), net.layers)
    for (w, b, act), (w2, b2, act2), (mw, mb), (mw2, mb2) in zip(layers, found, moments, found_moments):
        assert act == act2 and all((x == y).all() for x, y in zip((w, b, *mw, *mb), (w2, b2, *mw2, *mb2)))


def test_streamed_adam_equals_in_memory_adam():
    rng = np.random.default_rng(4)
    net = ae.glorot_network(6, (4, 2, 4), 3)
    x = rng.standard_normal((50, 6))
    a = ae.adam_steps(net.layers, ae.zero_moments(net.layers), 0, x, 8)
    b_layers, b_mom, b_step, b_total = ae.adam_steps(net.layers, ae.zero_moments(net.layers), 0, x[:24], 8)
    b = ae.adam_steps(b_layers, b_mom, b_step, x[24:], 8)
    assert a[2] == b[2] == 7
    for (wa, ba, _), (wb, bb, _) in zip(a[0], b[0]):
        assert np.allclose(wa, wb) and np.allclose(ba, bb)
