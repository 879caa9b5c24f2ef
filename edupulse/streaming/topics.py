"""Streaming sources: message topics as Structured Streaming DataFrames.

Every source yields ``partition``, ``offset``, ``arrival_ts``, ``value``.
:func:`read_topic_files` reads a folder where topic segments land as Parquet
files (one micro-batch per ``max_files`` files), :func:`read_landed_messages` a
table of the landing folder (in batches of bytes); :func:`read_kafka` reads a
Kafka topic directly (needs the Kafka connector on the classpath, which this
package does not ship). Offsets are tracked by the query's checkpoint, so a
restart resumes where the last committed batch ended, together with the
operator state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from edupulse.functions.intervals import unread_messages
from edupulse.operators.video import islands
from edupulse.sources.raw import MESSAGE_SCHEMA, table_path
from edupulse.sources.warehouse import is_folder


def read_topic_files(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(path)


#: Landed files that one micro-batch takes in, in bytes. Each batch commits all of the state's partitions, so many small ones cost far more than their messages.
BATCH_BYTES = 256 * 1024**2


def read_landed_messages(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A message table of the landing folder as a stream: one file, or a folder that files are added to.

    Files of a folder are read in batches of ``BATCH_BYTES``, however many they are.
    """
    path = table_path(base, table)
    if is_folder(spark, path):
        return spark.readStream.schema(MESSAGE_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", f"{table}.parquet").parquet(base)


def offsets_per_trigger(per_partition_per_second: int, partitions: int, interval_seconds: float = 3.0) -> int:
    """Cap for one micro-batch from a per-partition rate (records/s), as ``maxOffsetsPerTrigger``."""
    return max(1, int(per_partition_per_second * partitions * interval_seconds))


def read_kafka(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A Kafka topic as messages. ``max_offsets_per_trigger`` caps a batch (rate x partitions x interval)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "partition", "offset", F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value")
    )


#: Offsets of one partition that share a state; a part read without gaps is kept as one range.
PART = 1_000_000


def once_per_message(messages: DataFrame) -> DataFrame:
    """Drop redeliveries of a (partition, offset), however late a message or its copy arrives.

    With a column ``topic``, partitions of different topics are told apart.
    The state holds ranges of offsets, not messages: a million consecutive
    ones are a single range, so it stays small however long the stream runs.
    """
    # times travel as numbers, which no time zone can change
    names = [c for c in ("topic", "partition") if c in messages.columns]
    rows = messages.select(*names, "offset", F.unix_micros("arrival_ts").alias("arrived"), "value", F.floor(F.col("offset") / PART).alias("part"))
    fresh = rows.groupBy(*names, "part").applyInPandasWithState(
        unread_messages(), rows.drop("part").schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout
    )
    return fresh.select(*names, "offset", F.timestamp_micros("arrived").alias("arrival_ts"), "value")


def once_per_message_by_key(messages: DataFrame) -> DataFrame:
    """The same with a small key kept for each message, for queries with a custom state of their own: Spark allows one per query."""
    return messages.dropDuplicates(["partition", "offset"])


#: Ranges of offsets read so far, without their ends, by part.
OFFSETS_READ = "topic string, partition int, part bigint, ps bigint, pe bigint"

STRETCH = 10_000


def _by_part(batch: DataFrame) -> DataFrame:
    topic = F.col("topic") if "topic" in batch.columns else F.lit("")
    return batch.withColumn("_topic", topic).withColumn("_part", F.floor(F.col("offset") / PART))


def first_deliveries(batch: DataFrame, read: DataFrame) -> DataFrame:
    """Each message of a micro-batch once, without those that earlier ones brought (``read``, see :func:`offsets_read`).

    For sinks: unlike :func:`once_per_message` it needs no state store, which writes a file for each of its partitions on every batch.
    """
    rows = _by_part(batch.dropDuplicates([c for c in ("topic", "partition", "offset") if c in batch.columns]))
    known = (rows["_topic"] == read["topic"]) & (rows["partition"] == read["partition"]) & (rows["_part"] == read["part"])
    return rows.join(read, known & (rows["offset"] >= read["ps"]) & (rows["offset"] < read["pe"]), "left_anti").select(*batch.columns)


def offsets_read(batch: DataFrame, read: DataFrame) -> DataFrame:
    """The ranges ``read``, with the offsets of one more micro-batch. They are joined within short stretches first, by many tasks."""
    within = ["topic", "partition", "part"]
    fresh = _by_part(batch).select(
        F.col("_topic").alias("topic"), "partition", F.col("_part").alias("part"), F.col("offset").alias("ps"), (F.col("offset") + 1).alias("pe"),
        F.floor(F.col("offset") / STRETCH).alias("stretch"),
    )
    return islands(read.unionByName(islands(fresh, [*within, "stretch"]).drop("stretch")), within)
