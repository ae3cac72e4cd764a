"""Vectors without an id among vectors that have one."""

from txscore.llm.vectors import near_vectors


def test_vectors_without_id_name_no_group(spark):
    rows = [(5, [1.0, 0.0]), (None, [1.0, 0.01]), (7, [1.0, 0.02]), (None, [0.0, 1.0]), (None, [0.0, 1.0]), (9, [-1.0, 0.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got if r.vec_id or r.component_id) == [(0, 2, 5), (5, 2, 5), (7, 2, 5), (9, 0, 9)]
    assert [(r.n_links, r.component_id) for r in got if not r.vec_id and not r.component_id] == [(1, None)] * 2
