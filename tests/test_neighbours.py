"""Nearest rows against a plain search of all pairs."""

import numpy as np
import pytest

from txscore.operators import neighbours
from txscore.operators.features import CARD_FEATURES
from txscore.plans import cards, detectors, streams
from txscore.sources.tables import read_table


def plain_search(asked, known, k):
    """``asked_id, rank, known_id, distance`` of dictionaries of vectors."""
    rows = []
    for i, x in asked.items():
        near = sorted((float(np.sqrt(sum((a - b) ** 2 if a != b else 0.0 for a, b in zip(x, y)))), j) for j, y in known.items())
        rows += [(i, rank, j, d) for rank, (d, j) in enumerate(near[:k], 1)]
    return rows


@pytest.mark.parametrize("block_rows", [10, 4096])
def test_all_nearest_rows_are_found(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 30)
    draw = np.random.default_rng(4)
    spots = draw.normal(size=(12, 4)) * 6
    # Whole numbers, so that ties are exact.
    near = lambda n: (spots[draw.integers(0, 12, n)] + draw.normal(size=(n, 4)) * 2).round()
    known = {int(i): list(map(float, v)) for i, v in zip(draw.permutation(500), near(400))}
    known[900] = known[901] = [3.0, 3.0, 3.0, 3.0]
    known[902] = [float("inf"), 0.0, 0.0, 0.0]
    asked = {i: list(map(float, v)) for i, v in enumerate(near(150))}
    asked |= {500: [3.0, 3.0, 3.0, 3.0], 501: [1e9, 0.0, 0.0, 0.0], 502: [float("inf"), 0.0, 1.0, 0.0], 503: [-0.0, 0.0, 0.0, 0.0]}
    table = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} bigint, features array<double>")
    got = sorted(map(tuple, neighbours.nearest_rows(table(asked, "asked_id"), table(known, "known_id"), 3, 4).collect()))
    want = sorted(plain_search(asked, known, 3))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_few_or_no_known_rows(spark):
    asked = spark.createDataFrame([(1, [0.0]), (2, [5.0])], "asked_id bigint, features array<double>")
    known = spark.createDataFrame([(7, [4.0])], "known_id bigint, features array<double>")
    search = lambda a, b: sorted(map(tuple, neighbours.nearest_rows(a, b, 3, 1).collect()))
    assert search(asked, known) == [(1, 1, 7, 4.0), (2, 1, 7, 1.0)]
    assert search(asked, known.limit(0)) == [] and search(asked.limit(0), known) == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_frauds_like_the_flagged_lines(spark, request, folder):
    folder = request.getfixturevalue(folder)
    params = read_table(spark, folder, "scaler_params").toPandas().set_index("feature")
    scaled = lambda frame: (frame[CARD_FEATURES].astype(float) - params["mean"][CARD_FEATURES]) / params["scale"][CARD_FEATURES]
    frauds = read_table(spark, folder, "card_tx").where("Class = 1").toPandas().dropna().sort_values("row_id").drop_duplicates(CARD_FEATURES)
    flagged = {r.line_no for r in streams.score_card_lines_stream(spark, folder).collect() if r.forest_flag or r.ae_flag}
    lines = cards.read_card_csv(spark, folder).toPandas()
    lines = lines[lines.line_no.isin(flagged)]
    table = lambda frame, key: dict(zip(frame[key].tolist(), scaled(frame).to_numpy().tolist()))
    want = sorted(plain_search(table(lines, "line_no"), table(frauds, "row_id"), 3))
    got = sorted(map(tuple, detectors.similar_past_frauds(spark, folder).collect()))
    assert flagged and [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])
