"""The streaming metrics evaluated over a whole message table.

Each query takes ``(spark, base)`` and applies the same operators the
streaming jobs run, to the full table read statically: the result is what
the stream holds once it has consumed every message, whatever the batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.operators import accounts
from edupulse.operators import geo as G
from edupulse.operators import mastery as MA
from edupulse.operators import pages as P
from edupulse.operators import registrations as R
from edupulse.operators import video as VI
from edupulse.sources.raw import read_ip_ranges, read_messages


def _regs(spark, base):
    return R.parse_registrations(read_messages(spark, base, "register_msgs"))


def parse_registrations(spark: SparkSession, base: str) -> DataFrame:
    return _regs(spark, base)


def rejected_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Registration messages dropped by the parser (null, or not three fields), with the reason."""
    return R.rejected_registrations(read_messages(spark, base, "register_msgs"))


def registration_totals(spark: SparkSession, base: str) -> DataFrame:
    return R.registration_totals(_regs(spark, base))


def registration_window(spark: SparkSession, base: str) -> DataFrame:
    return R.registration_window(_regs(spark, base), "arrival_ts", "60 seconds", "6 seconds")


def registration_window_by_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Registrations per platform in one-minute windows sliding every six seconds, by the
    registration's own createtime (messages whose time cannot be read are left out)."""
    regs = R.with_event_time(_regs(spark, base)).where(F.col("event_ts").isNotNull())
    return R.registration_window(regs, "event_ts", "60 seconds", "6 seconds")


def registration_salted_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.salted_counts(_regs(spark, base), 3)


def _answers(spark, base):
    return MA.parse_quiz_answers(read_messages(spark, base, "quiz_msgs"))


def parse_quiz_answers(spark: SparkSession, base: str) -> DataFrame:
    return _answers(spark, base).drop("arrival_ts")


def rejected_quiz_answers(spark: SparkSession, base: str) -> DataFrame:
    """Answer messages dropped by the parser, with the reason."""
    return MA.rejected_quiz_answers(read_messages(spark, base, "quiz_msgs"))


def answered_questions(spark: SparkSession, base: str) -> DataFrame:
    return MA.answered_questions(_answers(spark, base))


def point_mastery(spark: SparkSession, base: str) -> DataFrame:
    return MA.point_mastery(_answers(spark, base))


def _views(spark, base):
    return P.parse_page_views(read_messages(spark, base, "page_msgs"))


def parse_page_views(spark: SparkSession, base: str) -> DataFrame:
    return _views(spark, base).drop("arrival_ts")


def rejected_page_views(spark: SparkSession, base: str) -> DataFrame:
    """Page-view messages dropped by the parser (broken JSON or bad page ids), with the reason."""
    return P.rejected_page_views(read_messages(spark, base, "page_msgs"))


def click_province(spark: SparkSession, base: str) -> DataFrame:
    return G.with_province(_views(spark, base), read_ip_ranges(spark, base)).select("partition", "offset", "ip", "province")


def page_path_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.page_path_counts(_views(spark, base))


def funnel_rates(spark: SparkSession, base: str) -> DataFrame:
    counts = _views(spark, base).groupBy("page_id").agg(F.count(F.lit(1)).alias("num"))
    return P.funnel_rates(counts, spark)


def province_clicks(spark: SparkSession, base: str) -> DataFrame:
    return G.province_clicks(G.with_province(_views(spark, base), read_ip_ranges(spark, base)))


def top_provinces(spark: SparkSession, base: str) -> DataFrame:
    return G.top_provinces(province_clicks(spark, base), 3)


# Stored totals cover messages that arrived before 2024-03-07 00:00 UTC (as
# epoch seconds, so the session time zone plays no part); the rest arrive as
# new counts.
MERGE_CUTOFF_EPOCH = 1709769600


def merge_stored_totals(spark: SparkSession, base: str, cutoff_epoch: int = MERGE_CUTOFF_EPOCH) -> DataFrame:
    """Stored per-province totals plus the counts of later messages, fully merged."""
    views = G.with_province(_views(spark, base), read_ip_ranges(spark, base))
    before = F.col("arrival_ts") < F.timestamp_seconds(F.lit(cutoff_epoch))
    stored = G.province_clicks(views.where(before))
    new = G.province_clicks(views.where(~before))
    return G.merge_totals(stored, new, ["province"], "num")


def _plays(spark, base):
    return VI.parse_plays(read_messages(spark, base, "play_msgs"))


def parse_plays(spark: SparkSession, base: str) -> DataFrame:
    return _plays(spark, base)


def rejected_plays(spark: SparkSession, base: str) -> DataFrame:
    """Play messages the parser drops (broken JSON, bad numbers, reversed ranges), with the reason."""
    return VI.rejected_plays(read_messages(spark, base, "play_msgs"))


def _play_time(key):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return VI.play_time_by(_plays(spark, base), key)

    run.__name__ = f"play_time_by_{key}"
    run.__doc__ = f"Running play seconds per {key}."
    return run


play_time_by_chapter = _play_time("chapterid")
play_time_by_cware = _play_time("cwareid")
play_time_by_edutype = _play_time("edutypeid")
play_time_by_sourcetype = _play_time("sourcetype")
play_time_by_subject = _play_time("subjectid")


def video_progress(spark: SparkSession, base: str) -> DataFrame:
    return VI.video_progress(_plays(spark, base))


def watched_intervals(spark: SparkSession, base: str) -> DataFrame:
    return VI.watched_intervals(_plays(spark, base))


def video_audience(spark: SparkSession, base: str) -> DataFrame:
    return VI.audience(_plays(spark, base))


def course_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return VI.recommendations(_plays(spark, base))


def shared_accounts(spark: SparkSession, base: str) -> DataFrame:
    return accounts.shared_accounts(VI.parse_plays(read_messages(spark, base, "play_msgs")))
