from __future__ import annotations

import numpy as np

from skyband.llm.neighbours import nearest_neighbours


def test_nearest_by_inner_product(spark):
    """Vectors made up for the test: clusters of unequal length, one very common vector, and unusable ones."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)] + 0.4 * rng.normal(size=(4000, 16))
    x *= rng.uniform(0.5, 2, (4000, 1))
    x[1000:2200] = x[40]
    x = x.astype(np.float32)
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(4000 + 20 * i, v, 1) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<float>, point int")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 4000, 20))
    x, hits = x.astype(float), 0
    for q, found in got.items():
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(4000), -score.round(9))) if i != q][:20]
        hits += len({i for i, _ in found} & set(order))
        assert len(found) == 20 and q not in dict(found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert np.allclose([s for _, s in found], score[[i for i, _ in found]])
    assert hits / (20 * len(got)) >= 0.95


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).collect() == []
