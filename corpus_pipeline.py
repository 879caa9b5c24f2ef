"""Turn raw documents into a training mix: each stage reads what the one before wrote.

Documents without an id are left out. Columns that no stage needs pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm import decontamination, jaccard, language, mixing, passages
from edupulse.llm.tables import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); the others get theirs where `lang` is null.

    Where no document has a `lang` to learn from, it stays null.
    """
    lettered = docs.where(r"text rlike '\\p{L}'")
    net = language.fit(docs)
    if not net.languages:
        return lettered
    found = language.identify(lettered, net)
    lang = F.coalesce(docs["lang"], found["lang_pred"]).alias("lang")
    return lettered.join(found, docs["doc_id"] == found["doc_id"]).select(*(lang if c == "lang" else docs[c] for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    first = jaccard.similar_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents go only if that leaves no letter."""
    cut = passages.remove_passages(docs, saved(passages.repeated_passages(docs)))
    return cut.where(r"text rlike '\\p{L}'").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    leaks = decontamination.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their number of `copies` (in place of a column of that name)."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.drop("copies").join(taken, "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
