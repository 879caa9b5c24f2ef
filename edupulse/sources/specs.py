"""Declared layouts of the 23 raw logs and their clean tables.

Column order is the clean table's. ``a<-k1|k2`` reads column ``a`` from JSON
key ``k1``, falling back to ``k2``: the sources spell some keys their own way
(``webA`` carries the domain, ``sequnece``, ``questtype``).
"""

from __future__ import annotations

from edupulse.sources.logs import LogSpec, cols

# Member side.
MEMBER = LogSpec(
    "member.log",
    "dwd_member",
    cols(
        "uid:int, ad_id:int, birthday, email, fullname, iconurl, lastlogin, mailaddr, memberlevel, "
        "password, paymoney, phone, qq, register, regupdatetime, unitname, userip, zipcode, dt, dn"
    ),
)
MEMBER_REGTYPE = LogSpec(
    "memberRegtype.log",
    "dwd_member_regtype",
    cols(
        "uid:int, appkey, appregurl, bdp_uuid, createtime, domain<-webA|domain, isranreg, regsource, "
        "websiteid:int, dt, dn"
    ),
)
BASE_AD = LogSpec("baseadlog.log", "dwd_base_ad", cols("adid:int, adname, dn"), snapshot=True)
BASE_WEBSITE = LogSpec(
    "baswewebsite.log",
    "dwd_base_website",
    cols("siteid:int, sitename, siteurl, delete:int, createtime, creator, dn"),
    snapshot=True,
)
MEMBER_PAYMENTS = LogSpec(
    "pcentermempaymoney.log",
    "dwd_pcentermempaymoney",
    cols("uid:int, paymoney, siteid:int, vip_id:int, dt, dn"),
)
VIP_LEVEL = LogSpec(
    "pcenterMemViplevel.log",
    "dwd_vip_level",
    cols(
        "vip_id:int, vip_level, start_time, end_time, last_modify_time, max_free, min_free, "
        "next_level, operator, dn"
    ),
    snapshot=True,
    extra_keys=("discountval",),
)

# Quiz side.
CHAPTER = LogSpec(
    "QzChapter.log",
    "dwd_qz_chapter",
    cols(
        "chapterid:int, chapterlistid:int, chaptername, sequence, showstatus, status, creator, "
        "createtime, courseid:int, chapternum:int, outchapterid:int, dt, dn"
    ),
)
CHAPTER_LIST = LogSpec(
    "QzChapterList.log",
    "dwd_qz_chapter_list",
    cols(
        "chapterlistid:int, chapterlistname, courseid:int, chapterallnum:int, sequence, status, "
        "creator, createtime, dt, dn"
    ),
)
POINT = LogSpec(
    "QzPoint.log",
    "dwd_qz_point",
    cols(
        "pointid:int, courseid:int, pointname, pointyear, chapter, creator, createtime, status, "
        "modifystatus, excisenum:int, pointlistid:int, chapterid:int, sequence, pointdescribe, "
        "pointlevel, typelist, score:score, thought, remid, pointnamelist, typelistids, pointlist, dt, dn"
    ),
)
POINT_QUESTION = LogSpec(
    "QzPointQuestion.log",
    "dwd_qz_point_question",
    cols("pointid:int, questionid:int, questype:int<-questtype|questype, creator, createtime, dt, dn"),
)
SITE_COURSE = LogSpec(
    "QzSiteCourse.log",
    "dwd_qz_site_course",
    cols(
        "sitecourseid:int, siteid:int, courseid:int, sitecoursename, coursechapter, sequence, status, "
        "creator, createtime, helppaperstatus, servertype, boardid:int, showstatus, dt, dn"
    ),
)
COURSE = LogSpec(
    "QzCourse.log",
    "dwd_qz_course",
    cols(
        "courseid:int, majorid:int, coursename, coursechapter, sequence<-sequnece|sequence, isadvc, "
        "creator, createtime, status, chapterlistid:int, pointlistid:int, dt, dn"
    ),
)
COURSE_EDUSUBJECT = LogSpec(
    "QzCourseEduSubject.log",
    "dwd_qz_course_edusubject",
    cols("courseeduid:int, edusubjectid:int, courseid:int, creator, createtime, majorid:int, dt, dn"),
)
QUIZ_WEBSITE = LogSpec(
    "QzWebsite.log",
    "dwd_qz_website",
    cols(
        "siteid:int, sitename, domain, sequence, multicastserver, templateserver, status, creator, "
        "createtime, multicastgateway, multicastport, dt, dn"
    ),
)
MAJOR = LogSpec(
    "QzMajor.log",
    "dwd_qz_major",
    cols(
        "majorid:int, businessid:int, siteid:int, majorname, shortname, status, sequence, creator, "
        "createtime, columm_sitetype, dt, dn"
    ),
)
BUSINESS = LogSpec(
    "QzBusiness.log",
    "dwd_qz_business",
    cols("businessid:int, businessname, sequence, status, creator, createtime, siteid:int, dt, dn"),
)
PAPER_VIEW = LogSpec(
    "QzPaperView.log",
    "dwd_qz_paper_view",
    cols(
        "paperviewid:int, paperid:int, paperviewname, paperparam, openstatus, explainurl, iscontest, "
        "contesttime, conteststarttime, contestendtime, contesttimelimit, dayiid:int, status, creator, "
        "createtime, paperviewcatid:int, modifystatus, description, papertype, downurl, paperuse, "
        "paperdifficult, testreport, paperuseshow, dt, dn"
    ),
)
CENTER_PAPER = LogSpec(
    "QzCenterPaper.log",
    "dwd_qz_center_paper",
    cols("paperviewid:int, centerid:int, openstatus, sequence, creator, createtime, dt, dn"),
)
PAPER = LogSpec(
    "QzPaper.log",
    "dwd_qz_paper",
    cols(
        "paperid:int, papercatid:int, courseid:int, paperyear, chapter, suitnum, papername, status, "
        "creator, createtime, totalscore:score, chapterid:int, chapterlistid:int, dt, dn"
    ),
)
CENTER = LogSpec(
    "QzCenter.log",
    "dwd_qz_center",
    cols(
        "centerid:int, centername, centeryear, centertype, openstatus, centerparam, description, "
        "creator, createtime, sequence, provideuser, centerviewtype, stage, dt, dn"
    ),
)
QUESTION = LogSpec(
    "QzQuestion.log",
    "dwd_qz_question",
    cols(
        "questionid:int, parentid:int, questypeid:int, quesviewtype:int, content, answer, analysis, "
        "limitminute, score:score_or_zero, splitscore:score_or_zero, status, optnum:int, lecture, "
        "creator, createtime, modifystatus, attanswer, questag, vanalysisaddr, difficulty, quesskill, "
        "vdeoaddr, dt, dn"
    ),
)
QUESTION_TYPE = LogSpec(
    "QzQuestionType.log",
    "dwd_qz_question_type",
    cols(
        "quesviewtype:int, viewtypename, questypeid:int, description, status, creator, createtime, "
        "papertypename, sequence, remark, splitscoretype, dt, dn"
    ),
)
ANSWERS = LogSpec(
    "QzMemberPaperQuestion.log",
    "dwd_qz_member_paper_question",
    cols(
        "userid:int, paperviewid:int, chapterid:int, sitecourseid:int, questionid:int, majorid:int, "
        "useranswer, istrue, lasttime, opertype, paperid:int, spendtime:int, score:score, "
        "question_answer:int, dt, dn"
    ),
)

MEMBER_LOGS = (MEMBER, MEMBER_REGTYPE, MEMBER_PAYMENTS)
MEMBER_SNAPSHOTS = (BASE_AD, BASE_WEBSITE, VIP_LEVEL)
QUIZ_DIMENSION_LOGS = (
    CHAPTER,
    CHAPTER_LIST,
    POINT,
    POINT_QUESTION,
    SITE_COURSE,
    COURSE,
    COURSE_EDUSUBJECT,
    QUIZ_WEBSITE,
    MAJOR,
    BUSINESS,
    PAPER_VIEW,
    CENTER_PAPER,
    PAPER,
    CENTER,
    QUESTION,
    QUESTION_TYPE,
)
ALL_SPECS = MEMBER_LOGS + MEMBER_SNAPSHOTS + QUIZ_DIMENSION_LOGS + (ANSWERS,)
BY_FILE = {s.file: s for s in ALL_SPECS}
