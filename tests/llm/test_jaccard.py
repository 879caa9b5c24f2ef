import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edupulse.llm import jaccard
from edupulse.llm.components import components


def shingle_set(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def brute_force(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    links, parent = Counter(), {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update((a, b))
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (top(i), links[i]) for i in sets}


def corpus(rng, groups, most):
    """Random words; each group holds a text, copies of it, and copies with a few words changed."""
    docs, word = [], lambda: f"w{rng.randrange(5000)}"
    for _ in range(groups):
        base = [word() for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, most)):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                text[rng.randrange(len(text))] = word()
            docs.append((rng.randrange(10**12), rng.choice([" ", ", "]).join(text)))
    return docs


@pytest.mark.parametrize("block_docs", [1024, 5])
def test_classes_and_links_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block_docs)
    rng = random.Random(3)
    docs = corpus(rng, 40, 14) + [(-1, None), (-2, ""), (-3, " ... "), (-4, "Two words"), (-5, "two, WORDS!"), (7, "long " * 30000), (8, "long " * 40000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("id", F.lit(None).cast("string")).withColumn("links", F.lit(1))
    found = {r.doc_id: (r.class_id, r.links) for r in jaccard.similar_documents(frame).collect()}
    assert found == brute_force(docs)


def test_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pruning_keeps_what_may_reach_the_threshold():
    least = jaccard.least_matches(0.8, 1e-6)
    assert least == sorted(least) and 0 < least[-1] < 0.8 * jaccard.HASHES


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(200, 260)] + [(9, 9)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(200, 260)}
