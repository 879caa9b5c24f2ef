import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edupulse.llm import vectors


def exact(rows, queries, k=5):
    """All neighbours by comparing each query with every vector."""
    good = {i: np.array(v, float) for i, v in rows if v and len(v) == 8 and all(c is not None and math.isfinite(c) for c in v) and any(v)}
    out = {}
    for q in queries:
        if q in good:
            scores = [(-round(float(good[q] @ x / np.linalg.norm(good[q]) / np.linalg.norm(x)), 12), i) for i, x in good.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("part, per_list", [(1 << 14, 100), (50, 10)])
def test_neighbours_of_clustered_and_equal_vectors(spark, monkeypatch, part, per_list):
    monkeypatch.setattr(vectors, "PART", part)
    monkeypatch.setattr(vectors, "PER_LIST", per_list)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    rows = [(int(k), (centres[k % 30] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist()) for k in range(1500)]
    rows += [(k, rows[7][1]) for k in range(2000, 2300)]  # one vector many times
    rows += [(3000, None), (3001, []), (3002, [0.0] * 8), (3003, [1.0] * 7 + [None]), (3004, [float("nan")] * 8), (3005, [float("inf")] * 8), (3006, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = {}
    for r in vectors.nearest(frame, frame.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    expected = exact(rows, [i for i, _ in rows if i % 50 == 0])
    assert found.keys() == expected.keys() and all(sorted(r) == [1, 2, 3, 4, 5] for r in found.values())
    hits = sum(found[q][n] == (i, pytest.approx(s, abs=1e-9)) for q, best in expected.items() for n, (i, s) in enumerate(best, 1))
    assert hits >= 0.95 * 5 * len(expected)
    assert [found[2050][n][0] for n in range(1, 6)] == [7, 2000, 2001, 2002, 2003]


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, -1.0])], "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert vectors.nearest(frame.limit(0), frame).count() == 0


def test_ties_between_vectors_of_one_direction_go_by_id(spark):
    frame = spark.createDataFrame([(k, [3.0 * (k + 1), -1.0 * (k + 1), 0.7 * (k + 1)]) for k in range(20)], "vec_id long, embedding array<double>")
    found = vectors.nearest(frame, frame.where("vec_id in (0, 3)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 4, 5]
