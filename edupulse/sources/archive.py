"""The archive of raw messages: compressed text by topic and day, with small files merged behind readers' backs.

Each micro-batch is a folder ``part=batch-<id>``. A merge writes the days that
got new messages anew, whole, into ``part=merged-<last batch>-<run>``. A folder
counts once Spark has marked it complete, so readers see either the batches or
the merged days, also while a merge runs or after one that failed. Nothing
reads the older folders then; the archive's owner may delete them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.sources.warehouse import list_children, path_exists

# Ends a message: the record separator, which JSON and tabbed text never hold bare.
END = "\x1e\n"


def _write(rows: DataFrame, folder: str) -> None:
    rows.select("value", "topic", "dt").write.mode("overwrite").option("compression", "snappy").option("lineSep", END).partitionBy("topic", "dt").text(folder)


def archive_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch of (topic, dt, value) without nulls; a replayed batch replaces itself."""
    _write(rows, f"{path}/part=batch-{int(batch_id)}")


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], "topic string, dt string, value string")
    rows = spark.read.option("lineSep", END).option("basePath", path).text(folders)
    return rows.select("topic", F.col("dt").cast("string").alias("dt"), "value")


def _contents(spark: SparkSession, path: str) -> tuple[int | None, dict[tuple[str, str], str], dict[int, list[str]]]:
    """The last merged batch, the merged folder of each topic and day, and the folders of later batches."""
    parts = [p.split("-") for p in list_children(spark, path) if p.startswith("part=") and path_exists(spark, f"{path}/{p}/_SUCCESS")]

    def days(part: list[str]) -> dict[tuple[str, str], str]:
        folder = f"{path}/{'-'.join(part)}"
        topics = [t for t in list_children(spark, folder) if t.startswith("topic=")]
        return {(t, d): f"{folder}/{t}/{d}" for t in topics for d in list_children(spark, f"{folder}/{t}") if d.startswith("dt=")}

    merges = sorted((p for p in parts if p[0] == "part=merged"), key=lambda p: (int(p[1]), p[2]))
    last = int(merges[-1][1]) if merges else None
    merged: dict[tuple[str, str], str] = {}
    for part in merges:
        merged |= days(part)
    later = sorted(int(p[1]) for p in parts if p[0] == "part=batch" and (last is None or int(p[1]) > last))
    return last, merged, {n: list(days(["part=batch", str(n)]).values()) for n in later}


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived messages (topic, dt, value)."""
    _, merged, later = _contents(spark, path)
    return _read(spark, path, [*merged.values(), *(f for folders in later.values() for f in folders)])


def merge_archive(spark: SparkSession, path: str) -> int | None:
    """Merge all batches but the newest, which may still be replayed, and return the last one merged.

    Only days with new messages are written again. The number of files of a
    topic and day follows from their size. Run one merge at a time.
    """
    last, merged, later = _contents(spark, path)
    batches = sorted(later)[:-1]
    fresh = [f for n in batches for f in later[n]]
    if not fresh:
        return last
    days = {f.rsplit("/", 1)[1] for f in fresh}
    rows = _read(spark, path, [f for (_, day), f in merged.items() if day in days] + fresh)
    _write(rows.hint("rebalance", "topic", "dt"), f"{path}/part=merged-{batches[-1]}-{uuid.uuid4().hex}")
    return batches[-1]
