"""Learner reports on small worked examples, and their totals on a landing folder."""

import os

import pytest
from conftest import rows
from pyspark.sql import functions as F
from edupulse.operators import video as VI
from edupulse.plans import batch_queries as B
from edupulse.plans import jobs as J
from edupulse.plans import stream_queries as SQ


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def test_channels_add_up(spark, base):
    found = B.channel_revenue(spark, base)
    assert found.agg(F.sum("members")).first()[0] == B.clean_member(spark, base).select("uid", "dn").distinct().count()


def test_each_answer_is_in_the_wide_table_or_lost(spark, base):
    from edupulse.operators import quiz as Q

    # the wide table has an answer once for each combination of its dimension rows, so distinct answers are compared
    columns = ["userid", "questionid", "useranswer", "lasttime", "paperviewid", "chapterid", "sitecourseid", "majorid", "dt", "dn"]
    every = B.clean_answers(spark, base).select(*columns).distinct().count()
    lost = B.incomplete_answers(spark, base)
    assert B.answer_detail(spark, base).select(*columns).distinct().count() + lost.select(*columns).distinct().count() == every
    lost = rows(J.lost_answers_job(spark, base))
    assert lost and all(r[0] in Q.DIMENSION_IDS and r[4] >= r[5] >= 1 for r in lost)


def test_audience(spark, base):
    plays = spark.createDataFrame([(1, 1, 1, 0, 10), (1, 1, 1, 5, 10), (2, 1, 1, 0, 5), (3, 1, 1, 7, 7), (3, 1, 2, 1, 2), (4, 1, 2, 2, 3), (4, 1, 2, 5, 6)], "userid int, cwareid int, videoid int, ps int, pe int")
    assert rows(VI.audience(plays), ["videoid", "start_s"]) == [(1, 1, 0, 5, 2, 2), (1, 1, 5, 10, 1, 2), (1, 2, 1, 3, 1, 1), (1, 2, 5, 6, 1, 1)]
    watched = SQ.video_audience(spark, base).agg(F.sum(F.expr("viewers * (end_s - start_s)"))).first()[0]
    assert watched == SQ.video_progress(spark, base).agg(F.sum("completetime")).first()[0]


def test_recommendations(spark, base):
    plays = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 2), (3, 4), (3, 4), (9, 8)], "userid int, cwareid int").selectExpr("*", "0 ps", "5 pe")
    assert [r for r in rows(VI.recommendations(plays), ["userid", "rk"]) if r[0] == 1] == [(1, 1, 3, 2), (1, 2, 4, 1)]
    seen = {}
    for r in SQ.parse_plays(spark, base).where("pe > ps").collect():
        seen.setdefault(r.userid, set()).add(r.cwareid)
    expected = []
    for user, own in seen.items():
        scores = {}
        for other in seen.values():
            for c in other - own:
                scores[c] = scores.get(c, 0) + len(own & other)
        best = sorted((-s, c) for c, s in scores.items() if s)[:3]
        expected += [(user, k, c, -s) for k, (s, c) in enumerate(best, 1)]
    assert rows(SQ.course_recommendations(spark, base)) == sorted(expected)
