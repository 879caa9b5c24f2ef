import random

import corpus_pipeline

# made-up words of two invented languages
SYLLABLES = {"aa": ["the", "ing", "on", "re", "st"], "bb": ["sch", "ung", "ein", "ü", "ver"]}


def prose(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(2, 6))) for _ in range(words))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(12)
    clean = [(k, prose(rng, name, 150), name if k % 3 else None, rng.choice("st")) for k in range(300) for name in [rng.choice("ab") * 2]]
    passage, item = prose(rng, "aa", 70), prose(rng, "aa", 30)
    rows = clean + [(400, None, None, None), (401, " 12 ", "aa", "s"), (402, clean[5][1], None, "s"), (403, clean[6][1] + " more", "aa", "s")]
    rows += [(410 + k, f"{prose(rng, 'bb', 90)} {passage} {prose(rng, 'bb', 90)}", "bb", "t") for k in range(3)] + [(420, f"{prose(rng, 'aa', 60)} {item} {prose(rng, 'aa', 60)}", "aa", "t")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    gone = [{400, 401}, {402, 403}, set(), {420}]
    left = {r[0] for r in rows}
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, gone, strict=False):
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)))
        left -= dropped
        found = {r.doc_id: r for r in docs.collect()}
        assert found.keys() == left and docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert all(found[k].text == text and found[k].lang == (lang or found[k].lang) for k, text, lang, _ in clean)
    assert [passage in found[410 + k].text for k in range(3)] == [True, False, False]
    assert all(r.n_chars == len(r.text) and r.lang for r in found.values())
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= left and all(1 <= r.copies <= 3 for r in mixed)
    size = lambda source: sum(len(r.text.split()) * r.copies for r in mixed if r.source == source)
    assert abs(size("t") - 2 * size("s")) < 1000


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def landed(spark, folder, rows, schema=COLUMNS, items=()):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_no_documents(spark, tmp_path):
    mix = corpus_pipeline.run(spark, landed(spark, tmp_path, []))
    assert mix.collect() == [] and mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]


def test_documents_stay_where_no_language_is_known(spark, tmp_path):
    rng = random.Random(4)
    rows = [(k, prose(rng, "aa", 90), None, None, None) for k in range(6)] + [(7, "...", None, None, None), (None, "no id", None, None, None)]
    assert {r.doc_id: (r.lang, r.copies) for r in corpus_pipeline.run(spark, landed(spark, tmp_path, rows)).collect()} == dict.fromkeys(range(6), (None, 1))


def test_other_columns_pass_through_whatever_their_names(spark, tmp_path):
    rng = random.Random(5)
    others = ["lang_pred", "class_id", "_hit", "_left", "_key", "_text", "id", "copies", "item"]
    passage = prose(rng, "aa", 70)
    rows = [(k, f"{prose(rng, 'aa', 90)} {passage}", "aa", "s", 0, *(f"{c}{k}" for c in others)) for k in range(5)]
    folder = landed(spark, tmp_path, rows, COLUMNS + "".join(f", {c} string" for c in others))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, folder))
        assert kept.columns == docs.columns and {r.doc_id: tuple(r[5:]) for r in kept.collect()} == {r[0]: r[5:] for r in rows}
        docs = kept
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert [(r.class_id, r.copies) for r in mix.orderBy("doc_id").collect()] == [(f"class_id{k}", 1) for k in range(5)]
