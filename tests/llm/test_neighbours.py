"""Nearest vectors: recall and order against brute force, and odd vectors."""

import numpy as np

from starloom.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 12)).astype(np.float32)
    points[100:400] = points[7]  # a third of all rows hold one vector
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    # Made-up odd rows: null, zero, non-finite, null components, a repeated row, no id.
    rows += [(1000, None, 1), (1020, [0.0] * 12, 1), (1040, [float("nan")] * 12, 1), (1060, [None] + [1.0] * 11, 1)]
    rows += [(1080, [float("inf")] * 12, 1), rows[20], (None, [1.0] * 12, 1)]
    got = {}
    for r in nearest(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(got) == list(range(0, 900, 20))
    exact, found = points.astype(float), 0
    for query, near in got.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 21)) and query not in [n[1] for n in near]
        assert [(-s, v) for _, v, s in near] == sorted((-s, v) for _, v, s in near)
        assert np.allclose([s for *_, s in near], exact[[v for _, v, _ in near]] @ exact[query])
        scores = exact @ exact[query]
        best = sorted((v for v in range(900) if v != query), key=lambda v: (-round(scores[v], 9), v))[:20]
        found += len({v for _, v, _ in near} & set(best))
    assert found >= 0.9 * 20 * len(got)


def test_few_and_no_vectors(spark):
    few = nearest(spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 1.0], 1), (20, [2.0, 0.0], 1)], SCHEMA))
    assert sorted(few.collect()) == [(0, 1, 20, 2.0), (0, 2, 1, 0.5), (20, 1, 0, 2.0), (20, 2, 1, 1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA)).count() == 0
