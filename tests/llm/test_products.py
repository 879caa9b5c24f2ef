import numpy as np
import pytest
from pyspark.sql import functions as F

from edupulse.llm import products


def exact(rows, queries, k=5):
    """All products by comparing each query with every vector of its size."""
    good = {i: v for i, v in rows if i is not None and v is not None and None not in v}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(good[q], v, strict=True)), i) for i, v in good.items() if i != q and len(v) == len(good[q])) if q in good else []
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("bucket", [8192, 40])
def test_products_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(products, "BUCKET", bucket)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 6)) * 100
    rows = [(k, [int(c) for c in (centres[k % 20] + 5 * rng.normal(size=6)) * rng.exponential()]) for k in range(900)]
    rows += [(k, rows[3][1]) for k in range(2000, 2150)]  # one vector many times
    rows += [(k, [int(c) for c in rng.integers(-1, 2, 6)]) for k in range(3000, 3100)]  # many equal products
    rows += [(4000, [0] * 6), (4050, None), (4100, []), (4101, []), (4150, [1, None, 2, 3, 4, 5]), (4200, [3, 4]), (None, [1] * 6), (4250, [-(2**28)] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("dims", F.lit("x"))
    found = products.largest_products(frame, frame.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == exact(rows, sorted(i for i, _ in rows if i is not None and i % 50 == 0))


def test_one_vector_and_none(spark):
    frame = spark.createDataFrame([(0, [1, 2])], "vec_id long, vector array<long>")
    assert products.largest_products(frame, frame).count() == 0
    assert products.largest_products(frame.limit(0), frame.limit(0)).count() == 0


def test_one_coordinate_narrows_near_copies_down():
    rng = np.random.default_rng(6)
    x = rng.permuted(np.tile(rng.integers(-300, 300, 16), (5000, 1)), axis=1)  # all of one length
    bucket = products.Bucket(np.arange(5000), x, 6)
    q = x[7:8].astype(float)
    _, (listed,) = bucket.candidates(q, np.array([0.9999 * bucket.length[0] * np.linalg.norm(q)]))
    assert listed is not None and len(listed) < 5000 / products.GAIN
