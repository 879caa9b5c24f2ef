"""Readers for the landing area: raw log lines, message topics and lookups.

The landing area is a folder of Parquet tables:

* line tables ``dim_logs``, ``member_logs`` (``line_no``, ``file``, ``line``)
  and ``answer_log`` (``line_no``, ``line``; all answer lines);
* message tables ``register_msgs``, ``quiz_msgs``, ``page_msgs``,
  ``play_msgs`` (``partition``, ``offset``, ``arrival_ts``, ``value``) as a
  topic consumer would receive them, redeliveries included;
* ``ip_ranges`` (``ip_start``, ``ip_end``, ``province``).

Filters on ``file`` are pushed down to the Parquet scan, and only the
columns a job needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.sources.logs import LogSpec

# Declared layouts of the landing tables (read with these, never inferred).
LINE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("file", T.StringType()), T.StructField("line", T.StringType())]
)
ANSWER_LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
IP_RANGE_SCHEMA = T.StructType(
    [T.StructField("ip_start", T.LongType()), T.StructField("ip_end", T.LongType()), T.StructField("province", T.StringType())]
)

LINE_TABLE_OF_FILE = {"QzMemberPaperQuestion.log": "answer_log"}
MEMBER_FILES = ("member.log", "memberRegtype.log", "pcentermempaymoney.log")

# Topic names of the four message tables.
TOPICS = {
    "register_msgs": "register_topic",
    "quiz_msgs": "qz_log",
    "page_msgs": "page_topic",
    "play_msgs": "course_learn",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def line_table_for(spec: LogSpec) -> str:
    if spec.file in LINE_TABLE_OF_FILE:
        return LINE_TABLE_OF_FILE[spec.file]
    return "member_logs" if spec.file in MEMBER_FILES else "dim_logs"


def read_line_table(spark: SparkSession, base: str, name: str, specs: list[LogSpec]) -> DataFrame:
    """Raw lines of the given logs in one table: ``line_no``, ``file``, ``line``."""
    path = table_path(base, name)
    if name == "answer_log":
        return spark.read.schema(ANSWER_LINE_SCHEMA).parquet(path).select("line_no", F.lit(specs[0].file).alias("file"), "line")
    files = F.col("file") == specs[0].file if len(specs) == 1 else F.col("file").isin([s.file for s in specs])
    return spark.read.schema(LINE_SCHEMA).parquet(path).where(files).select("line_no", "file", "line")


def read_lines(spark: SparkSession, base: str, spec: LogSpec) -> DataFrame:
    """Raw lines of one log."""
    return read_line_table(spark, base, line_table_for(spec), [spec])


def line_tables(spark: SparkSession, base: str, specs) -> dict[str, tuple[DataFrame, list[LogSpec]]]:
    """Each line table that holds one of the logs: its lines, read once, and the logs."""
    by_table: dict[str, list[LogSpec]] = {}
    for spec in specs:
        by_table.setdefault(line_table_for(spec), []).append(spec)
    return {name: (read_line_table(spark, base, name, own), own) for name, own in by_table.items()}


def read_messages(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A message table as delivered: ``partition``, ``offset``, ``arrival_ts``, ``value``."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, name))


def read_ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(IP_RANGE_SCHEMA).parquet(table_path(base, "ip_ranges"))


def once_per_offset(messages: DataFrame) -> DataFrame:
    """Drop redeliveries: a (partition, offset) pair names one message.

    A hash aggregate on the pair (high cardinality, no skew).
    """
    return messages.dropDuplicates(["partition", "offset"])
