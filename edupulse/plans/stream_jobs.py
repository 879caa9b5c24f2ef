"""The streaming jobs over a landing folder: read a message table as a stream until it is drained, and return the job's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edupulse.sources.archive import merge_archive, read_archive
from edupulse.sources.raw import TOPICS, read_ip_ranges, read_messages
from edupulse.sources.warehouse import Warehouse, new_run_folder
from edupulse.streaming import jobs as SJ
from edupulse.streaming.topics import read_landed_messages, read_topic_files

DRAIN = {"availableNow": True}


def registration_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root, msgs = new_run_folder(spark, "registration-stream"), read_landed_messages(spark, base, "register_msgs")
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all(SJ.registration_stream_job(msgs, out, f"{root}/checkpoints", DRAIN))
    schema = T.StructType([T.StructField("app_name", T.StringType()), T.StructField("num", T.LongType())])
    return out.read_latest(SJ.REGISTRATION_TOTALS, ["app_name"], schema)


def mastery_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root, msgs = new_run_folder(spark, "mastery-stream"), read_landed_messages(spark, base, "quiz_msgs")
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all(SJ.mastery_stream_job(msgs, out, f"{root}/checkpoints", DRAIN))
    schema = T.StructType(
        [
            T.StructField("userid", T.IntegerType()), T.StructField("courseid", T.IntegerType()),
            T.StructField("pointid", T.IntegerType()), T.StructField("qz_sum", T.LongType()),
            T.StructField("qz_count", T.LongType()), T.StructField("qz_istrue", T.LongType()),
            T.StructField("correct_rate", T.DecimalType(4, 2)), T.StructField("mastery_rate", T.DecimalType(4, 2)),
            T.StructField("createtime", T.StringType()), T.StructField("updatetime", T.StringType()),
        ]
    )
    return out.read_latest(SJ.POINT_DETAIL, ["userid", "courseid", "pointid"], schema)


def page_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root, msgs = new_run_folder(spark, "page-stream"), read_landed_messages(spark, base, "page_msgs")
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all(SJ.page_stream_job(msgs, read_ip_ranges(spark, base), out, f"{root}/checkpoints", DRAIN))
    return out.read(SJ.PAGE_JUMP_RATE)


def signup_conversion_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_folder(spark, "signup-conversion-stream")
    regs, views = (read_landed_messages(spark, base, table) for table in ("register_msgs", "page_msgs"))
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all(SJ.signup_conversion_stream_job(regs, views, out, f"{root}/checkpoints", DRAIN))
    return SJ.read_signup_conversion(out)


def visit_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_folder(spark, "visit-stream")
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all([SJ.visit_stream_job(read_landed_messages(spark, base, "page_msgs"), out, f"{root}/checkpoints", DRAIN)])
    return SJ.read_visits(out)


def video_stream_job(spark: SparkSession, base: str) -> DataFrame:
    root, msgs = new_run_folder(spark, "video-stream"), read_landed_messages(spark, base, "play_msgs")
    out = Warehouse(spark, f"{root}/out")
    SJ.await_all(SJ.video_stream_job(msgs, out, f"{root}/checkpoints", DRAIN))
    schema = T.StructType(
        [T.StructField(c, T.IntegerType()) for c in ["userid", "cwareid", "videoid"]]
        + [T.StructField(c, T.LongType()) for c in ["totaltime", "effecttime", "completetime"]]
    )
    return out.read_latest(SJ.VIDEO_DETAIL, ["userid", "cwareid", "videoid"], schema)


def raw_archive_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_folder(spark, "raw-archive")
    topics = {topic: read_landed_messages(spark, base, table) for table, topic in TOPICS.items()}
    SJ.await_all([SJ.raw_archive_job(topics, f"{root}/archive", f"{root}/checkpoints", DRAIN)])
    return read_archive(spark, f"{root}/archive")


def archive_compaction_job(spark: SparkSession, base: str, batches: int = 6) -> DataFrame:
    """Messages and bytes per topic, read back from an archive that was written in many batches and then merged."""
    root = new_run_folder(spark, "archive-compaction")
    topics = {}
    for table, topic in TOPICS.items():
        # the landed messages arrive as so many segments
        read_messages(spark, base, table).repartition(batches).write.parquet(f"{root}/{table}")
        topics[topic] = read_topic_files(spark, f"{root}/{table}")
    SJ.await_all([SJ.raw_archive_job(topics, f"{root}/archive", f"{root}/checkpoints", DRAIN)])
    merge_archive(spark, f"{root}/archive")
    sizes = F.sum(F.octet_length("value")).cast("bigint")
    return read_archive(spark, f"{root}/archive").groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), sizes.alias("value_bytes"))
