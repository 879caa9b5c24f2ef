"""Registration stream: platform labels, running totals and sliding windows.

Each function accepts a static or a streaming DataFrame, so the same code is
checked on a table and run on a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.functions import values as V
from edupulse.sources.raw import once_per_offset

# Platform names of the registration stream, by the message's second field.
APP_NAMES = {"1": "PC", "2": "APP"}
OTHER_APP = "Other"


def app_name(code: F.Column) -> F.Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for key, label in APP_NAMES.items():
        expr = expr.when(code == key, F.lit(label))
    return expr.otherwise(F.lit(OTHER_APP))


def split_tabbed(value: F.Column) -> F.Column:
    """Fields of a tab-separated message, trailing tabs removed first."""
    return F.split(V.strip_trailing_tabs(value), "\t", -1)


def parse_registrations(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Kept registrations: exactly three fields (uid, platform, createtime)."""
    msgs = once_per_offset(messages) if dedupe else messages
    parts = split_tabbed(F.col("value"))
    return (
        msgs.where(F.col("value").isNotNull())
        .withColumn("_f", parts)
        .where(F.size("_f") == 3)
        .select(
            "partition", "offset", "arrival_ts",
            F.get(F.col("_f"), 0).alias("uid"), app_name(F.get(F.col("_f"), 1)).alias("app_name"),
            F.get(F.col("_f"), 2).alias("createtime"),
        )
    )


def rejected_registrations(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages that :func:`parse_registrations` drops, with the reason."""
    msgs = once_per_offset(messages) if dedupe else messages
    reason = F.when(F.col("value").isNull(), F.lit("null value")).when(
        F.size(split_tabbed(F.col("value"))) != 3, F.lit("not three fields")
    )
    return V.rows_where(msgs.withColumn("reject_reason", reason), F.col("reject_reason").isNotNull())


def registration_totals(regs: DataFrame) -> DataFrame:
    """Running count per platform."""
    return regs.groupBy("app_name").agg(F.count(F.lit(1)).alias("num"))


def with_event_time(regs: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Add ``event_ts``: the message's own createtime as a timestamp (null when unreadable)."""
    return regs.withColumn("event_ts", F.try_to_timestamp(F.col("createtime"), F.lit(fmt)))


def registration_window(
    regs: DataFrame, time_col: str = "arrival_ts", size: str = "60 seconds", slide: str = "6 seconds"
) -> DataFrame:
    """Count per platform in each ``size`` window starting every ``slide`` since the epoch.

    ``time_col`` is the broker's ``arrival_ts`` by default; pass ``event_ts``
    (see :func:`with_event_time`) to count by the registration's own time,
    with a watermark on it when the input is a stream.
    """
    w = F.window(F.col(time_col), size, slide)
    return (
        regs.groupBy(w.alias("w"), "app_name")
        .agg(F.count(F.lit(1)).alias("num"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "app_name", "num")
    )


def salted_counts(regs: DataFrame, buckets: int = 3) -> DataFrame:
    """Count per platform in two stages: per (platform, salt), then per platform.

    The salt is a hash of the message's (partition, offset), so one hot
    platform is spread over ``buckets`` tasks in the first stage; the totals
    equal the plain count for any number of buckets.
    """
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(buckets))
    first = regs.groupBy("app_name", salt.alias("salt")).agg(F.count(F.lit(1)).alias("part"))
    return first.groupBy("app_name").agg(F.sum("part").cast("bigint").alias("num"))
