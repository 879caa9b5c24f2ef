import hashlib

import pytest
from pyspark.sql import functions as F

from edupulse.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and each one's siblings from left to right, level by level."""
    proofs, members, nodes = [""] * len(leaves), [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(b, min(b + 8, len(nodes))) for b in range(0, len(nodes), 8)]
        for run in runs:
            for n in run:
                for leaf in members[n]:
                    proofs[leaf] += "".join(nodes[m] for m in run if m != n)
        members = [[leaf for n in run for leaf in members[n]] for run in runs]
        nodes = [digest("".join(nodes[n] for n in run)) for run in runs]
    return nodes[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_tree_built_in_memory(spark, levels):
    counts = {None: 9, "": 1, "de": 64, "en": 73, "é": 65, "z": 7}
    rows = [(i * 3, lang, f"Text {i} é\n" if i % 5 else None) for lang, n in counts.items() for i in range(n)]
    rows += [(6, "z", "Text 2 é\n"), (None, "z", "no id")]  # a repeated row, and one without an id
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit(1))
    leaf = merkle.leaf_digest("doc_id", "lang", "text")
    found = merkle.audit(docs.select("*", leaf.alias("leaf"), F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("forged"), 256)).alias("received")), received="received", levels=levels).collect()

    leaves = {lang: sorted(((i is not None, i or 0), digest(field(i) + field(la) + field(t)), i) for i, la, t in rows if la == lang) for lang in counts}
    trees = {lang: tree([d for _, d, _ in v]) for lang, v in leaves.items()}
    order = sorted(counts, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, upper = tree([trees[lang][0] for lang in order])
    expected = [(i, d, trees[lang][0], root, digest(p + up)) for lang, up in zip(order, upper, strict=True) for (_, d, i), p in zip(leaves[lang], trees[lang][1], strict=True)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r[:5])) for r in found)
    assert all(r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in found)


def test_closed_form_positions_are_those_of_the_log():
    for count in (1, 2, 8, 9, 64, 65, 100, 513):
        levels = merkle.height(count)
        log = merkle.postorder([str(i) for i in range(count)], levels)
        nodes = [str(i) for i in range(count)]
        for level in range(levels + 1):
            at = merkle.position(level, merkle.np.arange(len(nodes)), count, levels)
            assert [log[p] for p in at] == nodes
            nodes = [digest("".join(nodes[b : b + 8])) for b in range(0, len(nodes), 8)]


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, one := digest("a"))], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in merkle.audit(docs).collect()] == [(1, one, one, one, digest(""), one, True)]
    assert merkle.audit(docs.limit(0)).count() == 0
