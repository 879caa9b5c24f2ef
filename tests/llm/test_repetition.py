import hashlib
import random

import numpy as np
import pytest

from edupulse.llm import repetition


def brute_runs(words):
    """All runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)  # the smallest period comes first
    # a stretch with period q also has the periods 2q, 3q, ...: those are the same stretch
    return sorted((s, n, q) for (s, n), q in found.items())


def samples():
    rng = random.Random(4)
    yield ""
    yield None
    yield " \n\t "
    yield "x"
    yield "a " * 50
    yield "a b a b a b a b a c c c c c c c"
    yield "é  é\té\né é é tail word " + "one two three " * 9 + "one two four"
    for _ in range(300):
        size = rng.choice([8, 20, 60, 200])
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(size)]
        at, p = rng.randrange(size), rng.randint(1, 12)
        words[at:] = [words[at + i % min(p, size - at)] for i in range(size - at)]
        yield " ".join(words + [rng.choice("abc") for _ in range(rng.choice([0, 5]))])


def expected(key, text):
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    runs = brute_runs(words)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
    return (key, len(runs), *longest, longest[1] and 1000 * longest[1] // longest[2], hashlib.sha256(lines.encode()).hexdigest(), " ".join(w for i, w in enumerate(words) if i not in dropped))


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rows = list(enumerate(samples()))
    found = repetition.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("missing", "x")).collect()
    assert [tuple(r) for r in sorted(found)] == [expected(*r) for r in rows]
    assert repetition.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("least", [1, 5])
def test_shared_words_of_neighbouring_suffixes(least):
    rng = np.random.default_rng(2)
    word, text = rng.integers(0, 2, 300), np.repeat([0, 1, 2], 100)
    a, b, shared = repetition.common_prefixes(word.astype(np.uint64), text, least)
    for x, y, n in zip(a, b, shared, strict=True):
        end = (text[x] + 1) * 100
        same = word[x : end][: end - max(x, y)] == word[y : end][: end - max(x, y)]
        assert text[x] == text[y] and n == (len(same) if same.all() else same.argmin()) >= least
