"""Quiz warehouse: five dimensions, the wide answer table and exam reports.

Dimension joins match the named ids plus ``dt`` and ``dn``: each day's full
dump of the catalogue is joined only with itself. The answer fact is joined
to the five dimensions of its own day and site; the dimensions are bounded
by the catalogue (not by traffic), and Spark broadcasts those that are small
enough.

Keys repeat in some dimensions (a chapter has many points and questions, a
course two subjects, a view two topics), and the joins keep every
combination: answers multiply accordingly and the reports count the
multiplied rows, as the warehouse always has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupulse.functions import values as V

DAY_SITE = ["dt", "dn"]


def chapter_dim(chapter: DataFrame, chapter_list: DataFrame, point: DataFrame, point_question: DataFrame) -> DataFrame:
    """Chapters with their list, points and point questions: one row per combination."""
    c, cl, p, pq = chapter.alias("c"), chapter_list.alias("cl"), point.alias("p"), point_question.alias("pq")
    j = (
        c.join(cl, (c.chapterlistid == cl.chapterlistid) & (c.dt == cl.dt) & (c.dn == cl.dn))
        .join(p, (c.chapterid == p.chapterid) & (c.dt == p.dt) & (c.dn == p.dn))
        .join(pq, (p.pointid == pq.pointid) & (p.dt == pq.dt) & (p.dn == pq.dn))
    )
    return j.select(
        c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.status,
        c.creator.alias("chapter_creator"), c.createtime.alias("chapter_createtime"),
        c.courseid.alias("chapter_courseid"), c.chapternum, cl.chapterallnum, c.outchapterid,
        cl.chapterlistname, p.pointid, pq.questionid, pq.questype, p.pointname, p.pointyear, p.chapter,
        p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist,
        p.score.alias("point_score"), p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist,
        c.dt, c.dn,
    )


def course_dim(site_course: DataFrame, course: DataFrame, edusubject: DataFrame) -> DataFrame:
    """Site courses with their course and subject links."""
    s, c, e = site_course.alias("s"), course.alias("c"), edusubject.alias("e")
    j = s.join(c, (s.courseid == c.courseid) & (s.dt == c.dt) & (s.dn == c.dn)).join(
        e, (s.courseid == e.courseid) & (s.dt == e.dt) & (s.dn == e.dn)
    )
    return j.select(
        s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
        s.creator.alias("sitecourse_creator"), s.createtime.alias("sitecourse_createtime"),
        s.helppaperstatus, s.servertype, s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc,
        c.chapterlistid, c.pointlistid, e.courseeduid, e.edusubjectid, s.dt, s.dn,
    )


def major_dim(major: DataFrame, website: DataFrame, business: DataFrame) -> DataFrame:
    """Majors with their quiz website and industry."""
    m, w, b = major.alias("m"), website.alias("w"), business.alias("b")
    j = m.join(w, (m.siteid == w.siteid) & (m.dt == w.dt) & (m.dn == w.dn)).join(
        b, (m.businessid == b.businessid) & (m.dt == b.dt) & (m.dn == b.dn)
    )
    return j.select(
        m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence,
        m.creator.alias("major_creator"), m.createtime.alias("major_createtime"), b.businessname,
        w.sitename, w.domain, w.multicastserver, w.templateserver, w.multicastgateway, w.multicastport,
        m.dt, m.dn,
    )


def paper_dim(view: DataFrame, center_paper: DataFrame, center: DataFrame, paper: DataFrame) -> DataFrame:
    """Paper views with topic links and topics (kept when absent) and their paper (required)."""
    v, cp, c, p = view.alias("v"), center_paper.alias("cp"), center.alias("c"), paper.alias("p")
    j = (
        v.join(cp, (v.paperviewid == cp.paperviewid) & (v.dt == cp.dt) & (v.dn == cp.dn), "left")
        .join(c, (cp.centerid == c.centerid) & (v.dt == c.dt) & (v.dn == c.dn), "left")
        .join(p, (v.paperid == p.paperid) & (v.dt == p.dt) & (v.dn == p.dn), "inner")
    )
    return j.select(
        v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
        v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
        v.creator.alias("paper_view_creator"), v.createtime.alias("paper_view_createtime"),
        v.paperviewcatid, v.modifystatus, v.description, v.paperuse, v.paperdifficult, v.testreport,
        v.paperuseshow, cp.centerid, cp.sequence, c.centername, c.centeryear, c.centertype,
        c.provideuser, c.centerviewtype, c.stage, p.papercatid, p.courseid, p.paperyear, p.suitnum,
        p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn,
    )


def question_dim(question: DataFrame, question_type: DataFrame) -> DataFrame:
    """Questions with their question type (the type's description kept as a column)."""
    q, t = question.alias("q"), question_type.alias("t")
    j = q.join(t, (q.questypeid == t.questypeid) & (q.dt == t.dt) & (q.dn == t.dn))
    qcols = [q[c] for c in question.columns if c not in DAY_SITE]
    return j.select(
        *qcols, t.viewtypename, t.papertypename, t.remark, t.splitscoretype, t.description, q.dt, q.dn,
    )


def answer_detail(answers, course, chapter, major, paper, question, also: tuple[str, ...] = ()) -> DataFrame:
    """The wide answer table: each answer joined to the five dimensions of its day and site.

    Inner joins on sitecourseid, chapterid, majorid, paperviewid and
    questionid (each with dt and dn). ``score`` and ``majorid`` come from the
    answer, ``paperid`` from the paper, ``courseid`` and ``siteid`` from the
    course, ``chapterlistid`` and ``pointlistid`` from the chapter; the
    answer's ``question_answer`` becomes ``user_question_answer``.

    ``also`` names further columns of ``answers`` to keep at the end.
    """
    a = answers.alias("a")
    co, ch, ma, pa, qu = course.alias("co"), chapter.alias("ch"), major.alias("ma"), paper.alias("pa"), question.alias("qu")

    def on(d, key):
        return (a[key] == d[key]) & (a.dt == d.dt) & (a.dn == d.dn)

    j = (
        a.join(co, on(co, "sitecourseid"))
        .join(ch, on(ch, "chapterid"))
        .join(ma, on(ma, "majorid"))
        .join(pa, on(pa, "paperviewid"))
        .join(qu, on(qu, "questionid"))
    )
    return j.select(
        a.userid, co.courseid, a.questionid, a.useranswer, a.istrue, a.lasttime, a.opertype, pa.paperid,
        a.spendtime, a.chapterid, ch.chaptername, ch.chapternum, ch.chapterallnum, ch.outchapterid,
        ch.chapterlistname, ch.pointid, ch.questype, ch.pointyear, ch.chapter, ch.pointname, ch.excisenum,
        ch.pointdescribe, ch.pointlevel, ch.typelist, ch.point_score, ch.thought, ch.remid,
        ch.pointnamelist, ch.typelistids, ch.pointlist, a.sitecourseid, co.siteid, co.sitecoursename,
        co.coursechapter, co.sequence.alias("course_sequence"), co.status.alias("course_status"),
        co.sitecourse_creator.alias("course_creator"), co.sitecourse_createtime.alias("course_createtime"),
        co.servertype, co.helppaperstatus, co.boardid, co.showstatus, a.majorid, co.coursename, co.isadvc,
        ch.chapterlistid, ch.pointlistid, co.courseeduid, co.edusubjectid, ma.businessid, ma.majorname,
        ma.shortname, ma.status.alias("major_status"), ma.sequence.alias("major_sequence"),
        ma.major_creator, ma.major_createtime, ma.businessname, ma.sitename, ma.domain,
        ma.multicastserver, ma.templateserver, ma.multicastgateway, ma.multicastport, a.paperviewid,
        pa.paperviewname, pa.paperparam, pa.openstatus, pa.explainurl, pa.iscontest, pa.contesttime,
        pa.conteststarttime, pa.contestendtime, pa.contesttimelimit, pa.dayiid,
        pa.status.alias("paper_status"), pa.paper_view_creator, pa.paper_view_createtime,
        pa.paperviewcatid, pa.modifystatus, pa.description, pa.paperuse, pa.testreport, pa.centerid,
        pa.sequence.alias("paper_sequence"), pa.centername, pa.centeryear, pa.centertype, pa.provideuser,
        pa.centerviewtype, pa.stage.alias("paper_stage"), pa.papercatid, pa.paperyear, pa.suitnum,
        pa.papername, pa.totalscore, qu.parentid.alias("question_parentid"), qu.questypeid,
        qu.quesviewtype, qu.content.alias("question_content"), qu.answer.alias("question_answer"),
        qu.analysis.alias("question_analysis"), qu.limitminute.alias("question_limitminute"), a.score,
        qu.splitscore, qu.lecture, qu.creator.alias("question_creator"),
        qu.createtime.alias("question_createtime"), qu.modifystatus.alias("question_modifystatus"),
        qu.attanswer.alias("question_attanswer"), qu.questag.alias("question_questag"),
        qu.vanalysisaddr.alias("question_vanalysisaddr"), qu.difficulty.alias("question_difficulty"),
        qu.quesskill, qu.vdeoaddr, qu.description.alias("question_description"),
        qu.splitscoretype.alias("question_splitscoretype"),
        a.question_answer.alias("user_question_answer"), a.dt, a.dn, *[a[c] for c in also],
    )


def counted_answers(answers, course, chapter, major, paper, question) -> DataFrame:
    """What the exam reports read of the wide answer table, without its repeated rows.

    A dimension that holds a key n times gives n wide rows. Here each
    dimension is reduced to one row per key with its count, and an answer
    carries the product of the counts as ``times``.
    """
    out = answers.withColumnRenamed("question_answer", "user_question_answer").withColumn("times", F.lit(1).cast("bigint"))
    sides = [(course, ["sitecourseid"]), (chapter, ["chapterid"]), (major, ["majorid"]), (paper, ["paperviewid", "paperviewname"]), (question, ["questionid"])]
    for dim, columns in sides:
        count = dim.groupBy(*columns, *DAY_SITE).agg(F.count(F.lit(1)).alias("_n"))
        out = out.join(count, [columns[0], *DAY_SITE]).withColumn("times", F.col("times") * F.col("_n")).drop("_n")
    return out.select("userid", "paperviewid", "paperviewname", "questionid", "score", "spendtime", "user_question_answer", "times", *DAY_SITE)


# Dimensions of the wide answer table and the answer's column that names their row.
DIMENSION_IDS = {"course": "sitecourseid", "chapter": "chapterid", "major": "majorid", "paper": "paperviewid", "question": "questionid"}


def incomplete_answers(answers, course, chapter, major, paper, question) -> DataFrame:
    """Answers that the wide table and the reports lose, each once, with the dimensions (``lacks``) that have no row for them."""
    lacking = []
    for (name, key), dim in zip(DIMENSION_IDS.items(), (course, chapter, major, paper, question), strict=True):
        known = dim.select(key, *DAY_SITE).distinct().withColumn(f"_{name}", F.lit(True))
        answers = answers.join(known, [key, *DAY_SITE], "left")
        lacking.append(F.when(F.col(f"_{name}").isNull(), F.struct(F.lit(name).alias("dimension"), F.col(key).alias("missing_id"))))
    lost = answers.withColumn("lacks", F.array_compact(F.array(*lacking))).where(F.size("lacks") > 0)
    return lost.drop(*(f"_{name}" for name in DIMENSION_IDS))


def lost_answers(incomplete: DataFrame) -> DataFrame:
    """Lost answers and their users per dimension, missing id, day and site."""
    each = incomplete.select(F.explode("lacks").alias("l"), *DAY_SITE, "userid")
    return each.groupBy("l.dimension", "l.missing_id", *DAY_SITE).agg(F.count(F.lit(1)).alias("answers"), F.count_distinct("userid").alias("users"))


def _times(detail: DataFrame) -> Column:
    """How many wide rows a row stands for."""
    return F.col("times") if "times" in detail.columns else F.lit(1).cast("bigint")


def _rows_if(condition: Column, times: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, times)), F.lit(0).cast("bigint"))


PAPER_KEYS = ["paperviewid", "paperviewname", "dt", "dn"]


def paper_averages(detail: DataFrame) -> DataFrame:
    """Mean score (decimal(4,1)) and mean answer time (decimal(10,1)) per paper view, site and day.

    Means are exact: integer sums of tenths and seconds, divided and rounded
    half away from zero in integer arithmetic.
    """
    times = _times(detail)
    g = detail.groupBy(*PAPER_KEYS).agg(
        F.sum((F.col("score") * 10).cast("bigint") * times).alias("_s"),
        _rows_if(F.col("score").isNotNull(), times).alias("_ns"),
        F.sum(F.col("spendtime").cast("bigint") * times).alias("_t"),
        _rows_if(F.col("spendtime").isNotNull(), times).alias("_nt"),
    )
    return g.select(
        "paperviewid", "paperviewname",
        V.ratio_half_away(F.col("_s"), F.col("_ns") * 10, 1, 4).alias("avgscore"),
        V.ratio_half_away(F.col("_t"), F.col("_nt"), 1, 10).alias("avgspendtime"),
        "dt", "dn",
    )


def paper_extremes(detail: DataFrame) -> DataFrame:
    """Highest and lowest score per paper view, site and day."""
    return detail.groupBy(*PAPER_KEYS).agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


# Score bands of the segment report: (label, lower bound exclusive or None for inclusive 0, upper inclusive).
SCORE_BANDS = [("0-20", None, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80), ("80-100", 80, 100)]


def score_band(score: Column) -> Column:
    """'0-20' for 0 <= s <= 20, then '20-40' for 20 < s <= 40 and so on; null outside 0-100."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, low, high in SCORE_BANDS:
        lower_ok = (score >= 0) if low is None else (score > low)
        expr = expr.when(lower_ok & (score <= high), F.lit(label))
    return expr


# Users per block when a band's user list is assembled: each block's text is
# built by its own task, and only the block texts meet in the final row.
USER_BLOCK = 65536


def score_segments(detail: DataFrame, block: int = USER_BLOCK) -> DataFrame:
    """User ids per paper view and score band, ascending, repeats kept, comma-joined.

    Rows are first reduced to (group, userid, times), so a heavy user costs
    one entry per group, not one per answer. The list is then built in two
    levels: the text of each block of ``block`` consecutive user ids per
    group (blocks of one group spread over tasks), then the block texts in
    block order. The list of one band is a single text, of at most 2 GB. Floor division keeps the blocks in numeric order.
    """
    keys = ["paperviewid", "paperviewname", "score_segment", "dt", "dn"]
    per_user = (
        detail.withColumn("score_segment", score_band(F.col("score")))
        .groupBy(*keys, "userid")
        .agg(F.sum(_times(detail)).alias("times"))
    )
    blocks = per_user.withColumn("_block", F.floor(F.col("userid") / F.lit(block)))
    repeated = F.flatten(
        F.transform("_u", lambda x: F.array_repeat(x["userid"].cast("string"), x["times"].cast("int")))
    )
    texts = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sort_array(F.collect_list(F.struct("userid", "times"))).alias("_u"))
        .select(*keys, "_block", F.array_join(repeated, ",").alias("_text"))
    )
    joined = texts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_block", "_text"))).alias("_t"))
    userids = F.array_join(F.transform("_t", lambda x: x["_text"]), ",")
    return joined.select("paperviewid", "paperviewname", "score_segment", userids.alias("userids"), "dt", "dn")


def paper_pass_rate(detail: DataFrame, pass_mark: int = 60) -> DataFrame:
    """Failed (0..pass_mark inclusive) and passed (above) answers and the pass rate.

    One aggregation with two conditional counts; papers lacking either
    outcome are left out.
    """
    s = F.col("score")
    g = detail.groupBy(*PAPER_KEYS).agg(
        _rows_if((s >= 0) & (s <= pass_mark), _times(detail)).alias("unpasscount"),
        _rows_if(s > pass_mark, _times(detail)).alias("passcount"),
    )
    g = g.where((F.col("unpasscount") > 0) & (F.col("passcount") > 0))
    return g.select(
        "paperviewid", "paperviewname", "unpasscount", "passcount",
        V.ratio_half_away(F.col("passcount"), F.col("passcount") + F.col("unpasscount"), 2, 4).alias("rate"),
        "dt", "dn",
    )


def question_error_rate(detail: DataFrame) -> DataFrame:
    """Wrong and right answers per question, site and day, and the error rate."""
    u = F.col("user_question_answer")
    g = detail.groupBy("questionid", "dt", "dn").agg(
        _rows_if(u == 0, _times(detail)).alias("errcount"), _rows_if(u == 1, _times(detail)).alias("rightcount")
    )
    g = g.where((F.col("errcount") > 0) & (F.col("rightcount") > 0))
    return g.select(
        "questionid", "errcount", "rightcount",
        V.ratio_half_away(F.col("errcount"), F.col("errcount") + F.col("rightcount"), 2, 4).alias("rate"),
        "dt", "dn",
    )


def most_missed_questions(errors: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` questions with the most wrong answers (ties: questionid, dn)."""
    w = Window.partitionBy("dt").orderBy(F.col("errcount").desc(), "questionid", "dn")
    return errors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


RANKED_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename", "coursename",
    "majorname", "shortname", "papername", "score", "rk", "dt", "dn",
]


def _best_scores(detail: DataFrame, n: int, descending: bool) -> DataFrame:
    """The ``n`` best (or worst) distinct scores per day and paper view, with their rank.

    Sites are ranked together. The distinct scores of each (dt, paperviewid)
    are few (a decimal(4,1) has at most 19,999 values), so no window ever
    has to sort the answers of a popular paper.
    """
    order = F.col("score").desc_nulls_last() if descending else F.col("score").asc_nulls_first()
    ranked = detail.select("dt", "paperviewid", "score").distinct().withColumn(
        "rk", F.dense_rank().over(Window.partitionBy("dt", "paperviewid").orderBy(order)).cast("int")
    )
    return ranked.where(F.col("rk") <= n).select(
        F.col("dt").alias("_b_dt"), F.col("paperviewid").alias("_b_pv"), F.col("score").alias("_b_score"), "rk"
    )


def _holding(rows: DataFrame, best: DataFrame) -> DataFrame:
    """Rows that hold one of the best scores, with its rank."""
    same = (F.col("dt") == F.col("_b_dt")) & (F.col("paperviewid") == F.col("_b_pv")) & F.col("score").eqNullSafe(F.col("_b_score"))
    return rows.join(best, same).drop("_b_dt", "_b_pv", "_b_score")


def _ranked_scores(detail: DataFrame, n: int, descending: bool) -> DataFrame:
    """Wide answer rows holding one of the ``n`` best (or worst) scores."""
    return _holding(detail, _best_scores(detail, n, descending)).select(*RANKED_COLUMNS)


def ranked_answers(counted, answers, course, chapter, major, paper, question, n: int = 3, descending: bool = True) -> DataFrame:
    """The same from the answers and dimensions, where wide rows are built for the holders of a best score only.

    ``counted`` is the result of :func:`counted_answers`, from tables read anew.
    """
    winners = _holding(answers, _best_scores(counted, n, descending))
    return answer_detail(winners, course, chapter, major, paper, question, also=("rk",)).select(*RANKED_COLUMNS)


def top_scorers(detail: DataFrame, n: int = 3) -> DataFrame:
    return _ranked_scores(detail, n, descending=True)


def bottom_scorers(detail: DataFrame, n: int = 3) -> DataFrame:
    return _ranked_scores(detail, n, descending=False)
