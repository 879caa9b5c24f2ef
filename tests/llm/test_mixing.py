import random

import pytest

from edupulse.llm import mixing


def test_targets_stop_at_three_times_a_source_and_share_the_excess():
    assert mixing.targets([100, 10, 100], [1, 2, 3], 210, 3) == pytest.approx([45.0, 30.0, 135.0])
    assert mixing.targets([0, 5], [1, 1], 5, 3) == [0.0, 5.0]
    assert mixing.targets([], [], 0, 3) == []


@pytest.mark.parametrize("group", [100_000, 20])
def test_each_source_comes_within_a_document_of_its_target(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "GROUP", group)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rng = random.Random(1)
    rows = [(k, "w w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "d"), (5002, " \t\r\n", None), (5003, "x " * 40_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    size = {k: len((t or "").replace(" ", "_").split()) for k, t, _ in rows}
    assert {r.doc_id: r.size for r in found} == size and len(found) == len(rows)
    assert all(0 <= r.copies <= 3 for r in found)
    of, copies = {k: s for k, _, s in rows}, {r.doc_id: r.copies for r in found}
    for source in ("a", "b", "c", "d", None):
        mine = [r for r in found if of[r.doc_id] == source]
        assert mine[0].source_size == sum(r.size for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= max(r.size for r in mine)
    again = mixing.mix_sources(docs.repartition(7, "text")).collect()
    assert {r.doc_id: r.copies for r in again} == copies


def test_chances_are_kept_on_average():
    import numpy as np

    size, chance = np.array([1.0, 5, 2, 9, 4]), np.array([0.2, 0.5, 0.9, 0.4, 0.7])
    ids = np.arange(5, dtype=np.uint64)
    runs = np.array([mixing._pivot(size, chance, ids, seed * 50) for seed in range(4000)])
    assert np.abs(runs.mean(0) - chance).max() < 0.03
    assert np.allclose(runs @ size, chance @ size)


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
