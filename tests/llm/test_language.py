import random

from pyspark.sql import functions as F

from edupulse.llm import language

# made-up words of three invented languages
SYLLABLES = {"aa": ["the", "ing", "on", "re"], "bb": ["sch", "ung", "ein", "ü"], "cc": ["ción", "ado", "ll", "que"]}


def sentence(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(k, sentence(rng, name, rng.randrange(2, 200)), name, "x") for k in range(900) for name in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key string")
    net = language.fit(docs.where("doc_id < 600"), per_language=150)
    odd = [(1001, None), (1002, ""), (1003, "12 !?"), (1004, sentence(rng, "bb", 50_000)), (1005, "é"), (1006, sentence(rng, "aa", 40).upper())]
    new = docs.where("doc_id >= 600").select("doc_id", "text", "key").unionByName(spark.createDataFrame(odd, "doc_id long, text string").withColumn("key", F.lit(None).cast("string")))
    found = {r.doc_id: r for r in language.identify(new, net).collect()}
    right = [found[k].lang_pred == name for k, _, name, _ in rows if k >= 600]
    assert len(found) == len(right) + len(odd) and sum(right) > 0.98 * len(right)
    assert [found[k].lang_pred for k in (1001, 1002, 1003, 1004, 1006)] == ["und", "und", "und", "bb", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1005].lang_pred in SYLLABLES


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    net = language.fit(docs)
    assert [r.lang_pred for r in language.identify(docs, net).collect()] == ["und", "und"]
    assert language.identify(docs.limit(0), net).count() == 0


def test_thousands_of_copies_do_not_hide_a_language(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, "aa", 30), "aa") for _ in range(60)] + [(text, "cc") for text in (sentence(rng, "cc", 30), sentence(rng, "cc", 30)) for _ in range(3000)]
    net = language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    assert net.languages == ["aa", "cc"]
