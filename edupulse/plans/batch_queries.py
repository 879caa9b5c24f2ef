"""Batch queries over a landing folder: each takes ``(spark, base)`` and
returns a DataFrame computed from the raw tables in ``base``.

They compose the clean layer, the wide layer and the reports without saving
anything, so Catalyst sees one plan per query and prunes every column the
result does not need. The daily jobs in :mod:`edupulse.plans.jobs` run the
same operators but persist each layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edupulse.operators import learners as L
from edupulse.operators import members as M
from edupulse.operators import quiz as Q
from edupulse.operators.cleaning import rejected_lines
from edupulse.plans.tables import Landing
from edupulse.sources import specs as S
from edupulse.sources.raw import line_tables


# Clean layer ---------------------------------------------------------------

def _clean(spec):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return Landing(spark, base).clean(spec)

    run.__name__ = f"clean_{spec.table}"
    run.__doc__ = f"Clean table {spec.table} from {spec.file}."
    return run


clean_member = _clean(S.MEMBER)
clean_member_regtype = _clean(S.MEMBER_REGTYPE)
clean_base_ad = _clean(S.BASE_AD)
clean_base_website = _clean(S.BASE_WEBSITE)
clean_member_payments = _clean(S.MEMBER_PAYMENTS)
clean_vip_level = _clean(S.VIP_LEVEL)
clean_chapter = _clean(S.CHAPTER)
clean_chapter_list = _clean(S.CHAPTER_LIST)
clean_point = _clean(S.POINT)
clean_point_question = _clean(S.POINT_QUESTION)
clean_site_course = _clean(S.SITE_COURSE)
clean_course = _clean(S.COURSE)
clean_course_edusubject = _clean(S.COURSE_EDUSUBJECT)
clean_quiz_website = _clean(S.QUIZ_WEBSITE)
clean_major = _clean(S.MAJOR)
clean_business = _clean(S.BUSINESS)
clean_paper_view = _clean(S.PAPER_VIEW)
clean_center_paper = _clean(S.CENTER_PAPER)
clean_paper = _clean(S.PAPER)
clean_center = _clean(S.CENTER)
clean_question = _clean(S.QUESTION)
clean_question_type = _clean(S.QUESTION_TYPE)
clean_answers = _clean(S.ANSWERS)


def rejected_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw batch line that a cleaning step rejects, with a short reason."""
    return rejected_lines(line_tables(spark, base, S.ALL_SPECS))


# Member wide layer and reports ---------------------------------------------

def member_detail(spark: SparkSession, base: str) -> DataFrame:
    return M.member_detail(*Landing(spark, base).member_inputs())


def member_wide(spark: SparkSession, base: str) -> DataFrame:
    return M.member_wide(*Landing(spark, base).member_inputs())


def daily_payments(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return M.daily_payments(land.clean(S.MEMBER_PAYMENTS), land.clean(S.VIP_LEVEL))


def member_history(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return M.member_history(land.clean(S.MEMBER_PAYMENTS), land.clean(S.VIP_LEVEL))


def _members_by(column: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return M.members_by(member_wide(spark, base), column)

    run.__name__ = f"members_by_{column}"
    run.__doc__ = f"Members per {column}, site and day."
    return run


members_by_appregurl = _members_by("appregurl")
members_by_sitename = _members_by("sitename")
members_by_regsource = _members_by("regsourcename")
members_by_adname = _members_by("adname")
members_by_memberlevel = _members_by("memberlevel")
members_by_viplevel = _members_by("vip_level")


def top_three_payers(spark: SparkSession, base: str) -> DataFrame:
    return M.top_payers(member_wide(spark, base), 3)


# Quiz dimensions, wide table and reports ------------------------------------

def chapter_dim(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return Q.chapter_dim(
        land.clean(S.CHAPTER), land.clean(S.CHAPTER_LIST), land.clean(S.POINT), land.clean(S.POINT_QUESTION)
    )


def course_dim(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return Q.course_dim(land.clean(S.SITE_COURSE), land.clean(S.COURSE), land.clean(S.COURSE_EDUSUBJECT))


def major_dim(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return Q.major_dim(land.clean(S.MAJOR), land.clean(S.QUIZ_WEBSITE), land.clean(S.BUSINESS))


def paper_dim(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return Q.paper_dim(
        land.clean(S.PAPER_VIEW), land.clean(S.CENTER_PAPER), land.clean(S.CENTER), land.clean(S.PAPER)
    )


def question_dim(spark: SparkSession, base: str) -> DataFrame:
    land = Landing(spark, base)
    return Q.question_dim(land.clean(S.QUESTION), land.clean(S.QUESTION_TYPE))


def _answers_and_dims(spark: SparkSession, base: str) -> list[DataFrame]:
    dims = [dim(spark, base) for dim in (course_dim, chapter_dim, major_dim, paper_dim, question_dim)]
    return [Landing(spark, base).clean(S.ANSWERS), *dims]


def answer_detail(spark: SparkSession, base: str) -> DataFrame:
    return Q.answer_detail(*_answers_and_dims(spark, base))


def _counted_answers(spark: SparkSession, base: str) -> DataFrame:
    return Q.counted_answers(*_answers_and_dims(spark, base))


def paper_avg_time_score(spark: SparkSession, base: str) -> DataFrame:
    return Q.paper_averages(_counted_answers(spark, base))


def paper_max_min_score(spark: SparkSession, base: str) -> DataFrame:
    return Q.paper_extremes(_counted_answers(spark, base))


def paper_score_segments(spark: SparkSession, base: str) -> DataFrame:
    return Q.score_segments(_counted_answers(spark, base))


def paper_pass_rate(spark: SparkSession, base: str) -> DataFrame:
    return Q.paper_pass_rate(_counted_answers(spark, base))


def question_error_rate(spark: SparkSession, base: str) -> DataFrame:
    return Q.question_error_rate(_counted_answers(spark, base))


def most_missed_questions(spark: SparkSession, base: str) -> DataFrame:
    return Q.most_missed_questions(question_error_rate(spark, base), 3)


def top_three_scorers(spark: SparkSession, base: str) -> DataFrame:
    return Q.ranked_answers(_counted_answers(spark, base), *_answers_and_dims(spark, base), n=3)


def bottom_three_scorers(spark: SparkSession, base: str) -> DataFrame:
    return Q.ranked_answers(_counted_answers(spark, base), *_answers_and_dims(spark, base), n=3, descending=False)


def incomplete_answers(spark: SparkSession, base: str) -> DataFrame:
    return Q.incomplete_answers(*_answers_and_dims(spark, base))


# Learners ---------------------------------------------------------------------

def channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    return L.channel_revenue(member_wide(spark, base))


def learner_retention(spark: SparkSession, base: str) -> DataFrame:
    return L.retention(clean_member_regtype(spark, base), clean_answers(spark, base))


def wrong_questions(spark: SparkSession, base: str) -> DataFrame:
    return L.wrong_questions(clean_answers(spark, base))


def tier_learning(spark: SparkSession, base: str) -> DataFrame:
    return L.tier_learning(clean_answers(spark, base), member_history(spark, base))
