from decimal import Decimal

from conftest import rows

from edupulse.operators import quiz as Q
from edupulse.sources import specs as S


def empty_row(spec, **values):
    return tuple(values.get(c.name) for c in spec.columns)


def df(spark, spec, *records):
    return spark.createDataFrame([empty_row(spec, **r) for r in records], spec.schema)


DAY = {"dt": "20190722", "dn": "alpha"}


def test_paper_dim_keeps_views_without_topic_drops_without_paper(spark):
    views = df(spark, S.PAPER_VIEW, dict(paperviewid=1, paperid=10, **DAY), dict(paperviewid=2, paperid=99, **DAY))
    links = df(spark, S.CENTER_PAPER, dict(paperviewid=2, centerid=5, **DAY))
    centers = df(spark, S.CENTER, dict(centerid=5, centername="c5", **DAY))
    papers = df(spark, S.PAPER, dict(paperid=10, papername="p10", **DAY))
    got = rows(Q.paper_dim(views, links, centers, papers).select("paperviewid", "centerid", "centername", "papername"))
    assert got == [(1, None, None, "p10")]


def test_dimensions_match_day_and_site(spark):
    q = df(spark, S.QUESTION, dict(questionid=1, questypeid=3, **DAY))
    t = df(spark, S.QUESTION_TYPE, dict(questypeid=3, viewtypename="v", dt="20190723", dn="alpha"),
           dict(questypeid=3, viewtypename="w", dt="20190722", dn="beta"))
    assert Q.question_dim(q, t).count() == 0


def test_answer_detail_multiplies_by_points_and_questions(spark):
    chapter = df(spark, S.CHAPTER, dict(chapterid=1, chapterlistid=1, **DAY))
    clist = df(spark, S.CHAPTER_LIST, dict(chapterlistid=1, **DAY))
    points = df(spark, S.POINT, dict(pointid=1, chapterid=1, **DAY), dict(pointid=2, chapterid=1, **DAY))
    links = df(spark, S.POINT_QUESTION, *[dict(pointid=p, questionid=q, **DAY) for p in (1, 2) for q in (1, 2, 3)])
    chap = Q.chapter_dim(chapter, clist, points, links)
    course = Q.course_dim(df(spark, S.SITE_COURSE, dict(sitecourseid=1, courseid=1, **DAY)),
                          df(spark, S.COURSE, dict(courseid=1, **DAY)),
                          df(spark, S.COURSE_EDUSUBJECT, dict(courseid=1, courseeduid=1, **DAY)))
    major = Q.major_dim(df(spark, S.MAJOR, dict(majorid=1, siteid=1, businessid=1, **DAY)),
                        df(spark, S.QUIZ_WEBSITE, dict(siteid=1, **DAY)), df(spark, S.BUSINESS, dict(businessid=1, **DAY)))
    paper = Q.paper_dim(df(spark, S.PAPER_VIEW, dict(paperviewid=1, paperid=1, **DAY)),
                        df(spark, S.CENTER_PAPER), df(spark, S.CENTER), df(spark, S.PAPER, dict(paperid=1, **DAY)))
    question = Q.question_dim(df(spark, S.QUESTION, dict(questionid=7, questypeid=1, **DAY)),
                              df(spark, S.QUESTION_TYPE, dict(questypeid=1, **DAY)))
    answers = df(spark, S.ANSWERS, dict(userid=1, paperviewid=1, chapterid=1, sitecourseid=1, questionid=7,
                                         majorid=1, score=Decimal("50.0"), question_answer=1, **DAY))
    detail = Q.answer_detail(answers, course, chap, major, paper, question)
    assert detail.count() == 6
    assert len(detail.columns) == 119


DETAIL = ("userid int, paperviewid int, paperviewname string, chaptername string, pointname string, "
          "sitecoursename string, coursename string, majorname string, shortname string, papername string, "
          "score decimal(4,1), spendtime int, questionid int, user_question_answer int, dt string, dn string")


def detail(spark, records):
    out = []
    for r in records:
        base = dict(userid=1, paperviewid=1, paperviewname="p", score=None, spendtime=10, questionid=1,
                    user_question_answer=1, dt="d", dn="alpha")
        base.update(r)
        out.append((base["userid"], base["paperviewid"], base["paperviewname"], "c", "pt", "sc", "co", "m", "s",
                    "pp", base["score"], base["spendtime"], base["questionid"], base["user_question_answer"],
                    base["dt"], base["dn"]))
    return spark.createDataFrame(out, DETAIL)


def test_score_bands(spark):
    d = detail(spark, [dict(userid=u, score=Decimal(s)) for u, s in [(3, "0"), (1, "20"), (2, "20.1"), (5, "100"), (4, "101"), (2, "20")]])
    got = rows(Q.score_segments(d).select("score_segment", "userids"), ["score_segment"])
    assert got == [(None, "4"), ("0-20", "1,2,3"), ("20-40", "2"), ("80-100", "5")]


def test_pass_rate(spark):
    d = detail(spark, [dict(paperviewid=1, score=Decimal(s)) for s in ["0", "60", "60.1", "100"]]
               + [dict(paperviewid=2, score=Decimal("90"))])
    got = rows(Q.paper_pass_rate(d).select("paperviewid", "unpasscount", "passcount", "rate"))
    assert got == [(1, 2, 2, Decimal("0.50"))]


def test_error_rate_rounds_exact_ties_up(spark):
    d = detail(spark, [dict(user_question_answer=0)] * 29 + [dict(user_question_answer=1)] * 171
               + [dict(user_question_answer=None)])
    assert rows(Q.question_error_rate(d).select("errcount", "rightcount", "rate")) == [(29, 171, Decimal("0.15"))]


def test_averages_are_exact(spark):
    d = detail(spark, [dict(score=Decimal("72.2"), spendtime=1), dict(score=Decimal("72.3"), spendtime=2)])
    assert rows(Q.paper_averages(d).select("avgscore", "avgspendtime")) == [(Decimal("72.3"), Decimal("1.5"))]


def test_top_scorers_dense_rank_across_sites(spark):
    d = detail(spark, [dict(userid=i, score=Decimal(s), dn=dn) for i, (s, dn) in
                       enumerate([("90", "alpha"), ("90", "beta"), ("80", "alpha"), ("70", "alpha"), ("60", "beta")])])
    got = rows(Q.top_scorers(d).select("userid", "rk"), ["rk", "userid"])
    assert got == [(0, 1), (1, 1), (2, 2), (3, 3)]
    low = rows(Q.bottom_scorers(d).select("userid", "rk"), ["rk", "userid"])
    assert low == [(4, 1), (3, 2), (2, 3)]


def test_most_missed_per_day(spark):
    errors = spark.createDataFrame(
        [(q, e, 1, Decimal("0.5"), "d1", dn) for q, e, dn in [(1, 5, "b"), (1, 5, "a"), (2, 9, "a"), (3, 1, "a"), (4, 5, "a")]]
        + [(9, 1, 1, Decimal("0.5"), "d2", "a")],
        "questionid int, errcount long, rightcount long, rate decimal(4,2), dt string, dn string")
    got = rows(Q.most_missed_questions(errors).select("dt", "questionid", "dn"), ["dt", "questionid", "dn"])
    assert got == [("d1", 1, "a"), ("d1", 1, "b"), ("d1", 2, "a"), ("d2", 9, "a")]


def test_score_lists_keep_numeric_order_across_blocks(spark):
    ids = [5, -3, 12, 2, 5, 40, -1, 7, 12]
    d = detail(spark, [dict(userid=u, score=Decimal("10")) for u in ids])
    got = rows(Q.score_segments(d, block=4).select("userids"))
    assert got == [(",".join(str(u) for u in sorted(ids)),)]
