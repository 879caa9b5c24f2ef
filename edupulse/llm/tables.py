"""Tables kept between the steps of an operator, and sorted partitions read group by group."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that the session names, which all executors can read; the warehouse where it names none."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def saved(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back: computed once, and safe when executors are lost."""
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """`df`, kept, with the `index` of each row within its non-null `group`, from 0, and the group's `size`.

    Rows are dealt out by ranges of group and order; each task sorts its own range, and only
    the ranges' row counts are summed up to tell where each one begins.
    """
    ways = [group, *order]
    kept = saved(df.repartitionByRange(*ways).sortWithinPartitions(*ways).withColumn("_row", F.monotonically_increasing_id()))
    kept = kept.withColumn("_range", F.shiftright("_row", 33))
    ranges = kept.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")
    ranges = ranges.select(group, "_range", "_first", before.alias("_before"), F.sum("_rows").over(whole).alias("size"))
    return kept.join(ranges, [group, "_range"]).withColumn("index", F.col("_row") - F.col("_first") + F.col("_before")).drop("_row", "_range", "_first", "_before")


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of rows with an equal, non-null key in a sorted partition."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist()
        begin = 0
        for cut in cuts:
            yield pa.Table.from_batches([*held, batch.slice(begin, cut + 1 - begin)])
            held, begin = [], cut + 1
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)
