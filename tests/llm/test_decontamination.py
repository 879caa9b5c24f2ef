import random

import numpy as np

from edupulse.llm import decontamination as d


def squeeze(text):
    return "".join(c for c in text.lower() if c.isalnum())


def fewest_edits(item, text):
    """Edit distance of `item` to the nearest part of `text`."""
    row = [0] * (len(text) + 1)
    for j, c in enumerate(item, 1):
        new = [j]
        for k, o in enumerate(text, 1):
            new.append(min(row[k - 1] + (c != o), row[k] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 25))
        found = d.edits(np.frombuffer(item.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8), -len(item), len(text))
        assert found == fewest_edits(item, text)


def test_passages_are_found_within_their_budget(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices(["the", "ing", "on", "re", "schö", "t"], k=rng.randrange(1, 5))) for _ in range(n))
    items = [(k, prose(rng.randrange(8, 40))) for k in range(30)] + [(90, None), (91, ""), (92, "tiny")]
    docs = []
    for k in range(120):
        text = prose(rng.randrange(0, 120))
        if k % 3 == 0:
            chosen = list(items[rng.randrange(30)][1])
            for _ in range(rng.choice([0, 0, 1, 4, 8, 15, 30])):
                place = rng.randrange(len(chosen))
                chosen[place : place + rng.randrange(2)] = rng.choice(["", "x", "yy"])
            text = f"{text} {''.join(chosen).upper() if k % 2 else '. '.join(''.join(chosen).split())} {prose(20)}"
        docs.append((k, text))
    docs += [(900, None), (901, ""), (902, "a"), (903, prose(20_000) + items[3][1] + prose(9))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' item_id", "1 edits")
    found = {(r.doc_id, r.item_id): r.edits for r in d.benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {}
    for i, item in items[:30]:
        wanted = squeeze(item).encode().decode("latin-1")
        budget = len(wanted) // 10
        for k, text in docs:
            if k < 300 and (cost := fewest_edits(wanted, squeeze(text).encode().decode("latin-1"))) <= budget if k % 3 == 0 or k % 20 == 1 else False:
                expected[k, i] = cost
    assert len(expected) > 20 and {p: e for p, e in found.items() if p[0] < 300} == expected
    assert {p for p in found if p[0] >= 300} == {(903, 3)} and found[903, 3] == 0


def test_short_items_are_found_with_all_edits_promised(spark):
    rng = random.Random(8)
    items = [(n, "".join(rng.choices("abcdefghij", k=n))) for n in range(8, 45)]
    docs = []
    for n, item in items:
        for k in range(6):
            places = sorted(rng.sample(range(n), min(n, n // 10 + k // 4)))
            if k == 0:  # edits at equal distances leave the shortest stretches whole
                places = [(e + 1) * n // (n // 10 + 1) for e in range(n // 10)]
            text = "".join("x" if p in places else c for p, c in enumerate(item))
            docs.append((n * 10 + k, f"{'y' * rng.randrange(9)}{text}{'z' * rng.randrange(9)}"))
    found = d.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    cost = {(k, n): fewest_edits(item, text) for n, item in items for k, text in docs}
    assert {(r.doc_id, r.item_id): r.edits for r in found} == {(k, n): c for (k, n), c in cost.items() if c <= n // 10}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that is long enough")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text that is long enough")], "item_id long, text string")
    assert d.benchmark_matches(docs, items).count() == 1
    assert d.benchmark_matches(docs.limit(0), items).count() == d.benchmark_matches(docs, items.limit(0)).count() == 0
