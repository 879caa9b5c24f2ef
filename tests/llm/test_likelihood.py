import random

import numpy as np
import pyarrow as pa
import pytest

from edupulse.llm import likelihood as pl

CHAIN = {w: [f"w{(k * 7 + j) % 40}" for j in (1, 2)] for k, w in enumerate(f"w{k}" for k in range(40))}


def walk(rng, n):
    """Made-up text in which each word allows two successors."""
    out = [f"w{rng.randrange(40)}"]
    while len(out) < n:
        out.append(rng.choice(CHAIN[out[-1]]))
    return out


def test_log_chances_equal_a_plain_computation():
    texts = ["w1 w2 other w3", "", "w2", None, "w3 w1"]
    hashes = np.unique(pl.words(pa.array(["w1 w2 w3"])).hashes)
    model = pl.start(hashes)
    number = {w: int(model.number(pl.words(pa.array([w])).hashes)[0]) for w in ("w1", "w2", "w3", "other")}
    assert sorted(number.values()) == [0, 1, 2, 3]
    numbers, at, first = pl.numbered(model, pa.array(texts))
    found, expected = model.log_chance(numbers, at), []
    for text in texts:
        own = [number[w] for w in (text or "").split()]
        for k in range(len(own)):
            near = [own[k + s] if 0 <= k + s < len(own) else 4 for s in pl.AROUND]
            hidden = np.tanh(sum(model.context[j][n] for j, n in enumerate(near)) + model.bias)
            logits = hidden @ model.out[:-1] + model.out[-1]
            expected.append(logits[own[k]] - np.log(np.exp(logits).sum()))
    assert first.tolist() == [0, 4, 4, 5, 5, 7] and found == pytest.approx(expected, abs=1e-5)


def test_every_word_is_told_once():
    rng = random.Random(5)
    texts = [" ".join(walk(rng, rng.randrange(1, 90))) for _ in range(50)] + ["", None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["_text"])
    model = pl.start(np.unique(pl.words(pa.array(list(CHAIN))).hashes))
    told = [sum(r.column("seen")[0].as_py() for r in pl._train(model, 3, turn)(iter([batch]))) for turn in range(3)]
    assert min(told) > 0 and sum(told) == sum(len((t or "").split()) for t in texts)


def test_held_out_text_scores_above_shuffled_text(spark):
    rng = random.Random(8)
    train = [(k, " ".join(walk(rng, rng.randrange(20, 400))), 0) for k in range(800)]
    model = pl.fit(spark.createDataFrame(train, "doc_id long, text string, n_words int").repartition(4))
    pairs = []
    for k in range(100):
        text = walk(rng, 60)
        pairs += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(rng.sample(text, 60)))]
    odd = [(1000, None), (1001, ""), (1002, "unseen"), (1003, "w1 " * 200_000)]
    found = {r.doc_id: r for r in pl.score(spark.createDataFrame(pairs + odd, "doc_id long, text string"), model).collect()}
    assert len(found) == 204 and sum(found[2 * k].per_word > found[2 * k + 1].per_word for k in range(100)) >= 99
    # better than the frequencies of 40 words alone
    assert np.mean([found[2 * k].per_word for k in range(100)]) > -0.7 * np.log(40)
    assert [tuple(found[k])[1:] for k in (1000, 1001)] == [(0, 0.0, None)] * 2
    assert found[1002].n_words == 1 and found[1003].n_words == 200_000


@pytest.mark.parametrize("common", [1, 1 << 18])
def test_rare_words_divide_the_shared_outcome_by_their_counts(spark, monkeypatch, common):
    monkeypatch.setattr(pl, "COMMON", common)
    # made-up text: three frequent words, "seldom" three times and "once" one time
    docs = spark.createDataFrame([(k, "a b c " * 50 + ("seldom" if k < 3 else "once")) for k in range(4)], "doc_id long, text string")
    fitted = pl.fit(docs, vocabulary=3)
    tests = [(1, "a b seldom c a"), (2, "a b once c a"), (3, "a b qzxv c a"), (4, "a b c"), (None, "qzxv once")]
    found = {r.doc_id: r for r in pl.score(spark.createDataFrame(tests, "doc_id long, text string"), fitted).collect()}
    assert [found[k].n_words for k in (1, 2, 3, 4, None)] == [5, 5, 5, 3, 2]
    assert found[1].log_likelihood - found[2].log_likelihood == pytest.approx(np.log(4 / 2), abs=1e-5)
    assert found[2].log_likelihood - found[3].log_likelihood == pytest.approx(np.log(2 / 1), abs=1e-5)
    numbers, at, _ = pl.numbered(fitted.model, pa.array(["a b once c a"]))
    assert found[2].log_likelihood == pytest.approx(fitted.model.log_chance(numbers, at).sum() + np.log(2 / (4 + 2 + 1)), abs=1e-5)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [r.n_words for r in pl.score(docs, pl.fit(docs)).collect()] == [0]
    assert pl.score(docs.limit(0), pl.fit(docs.limit(0))).count() == 0
