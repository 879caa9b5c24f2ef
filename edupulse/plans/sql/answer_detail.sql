-- The wide answer table: each answer joined to the course, chapter, major,
-- paper and question dimensions of its day and site (inner joins).
SELECT a.userid, co.courseid, a.questionid, a.useranswer, a.istrue, a.lasttime, a.opertype, pa.paperid, a.spendtime,
       a.chapterid, ch.chaptername, ch.chapternum, ch.chapterallnum, ch.outchapterid, ch.chapterlistname, ch.pointid,
       ch.questype, ch.pointyear, ch.chapter, ch.pointname, ch.excisenum, ch.pointdescribe, ch.pointlevel, ch.typelist,
       ch.point_score, ch.thought, ch.remid, ch.pointnamelist, ch.typelistids, ch.pointlist, a.sitecourseid, co.siteid,
       co.sitecoursename, co.coursechapter, co.sequence AS course_sequence, co.status AS course_status,
       co.sitecourse_creator AS course_creator, co.sitecourse_createtime AS course_createtime, co.servertype,
       co.helppaperstatus, co.boardid, co.showstatus, a.majorid, co.coursename, co.isadvc, ch.chapterlistid,
       ch.pointlistid, co.courseeduid, co.edusubjectid, ma.businessid, ma.majorname, ma.shortname,
       ma.status AS major_status, ma.sequence AS major_sequence, ma.major_creator, ma.major_createtime,
       ma.businessname, ma.sitename, ma.domain, ma.multicastserver, ma.templateserver, ma.multicastgateway,
       ma.multicastport, a.paperviewid, pa.paperviewname, pa.paperparam, pa.openstatus, pa.explainurl, pa.iscontest,
       pa.contesttime, pa.conteststarttime, pa.contestendtime, pa.contesttimelimit, pa.dayiid,
       pa.status AS paper_status, pa.paper_view_creator, pa.paper_view_createtime, pa.paperviewcatid,
       pa.modifystatus, pa.description, pa.paperuse, pa.testreport, pa.centerid, pa.sequence AS paper_sequence,
       pa.centername, pa.centeryear, pa.centertype, pa.provideuser, pa.centerviewtype, pa.stage AS paper_stage,
       pa.papercatid, pa.paperyear, pa.suitnum, pa.papername, pa.totalscore, qu.parentid AS question_parentid,
       qu.questypeid, qu.quesviewtype, qu.content AS question_content, qu.answer AS question_answer,
       qu.analysis AS question_analysis, qu.limitminute AS question_limitminute, a.score, qu.splitscore, qu.lecture,
       qu.creator AS question_creator, qu.createtime AS question_createtime,
       qu.modifystatus AS question_modifystatus, qu.attanswer AS question_attanswer, qu.questag AS question_questag,
       qu.vanalysisaddr AS question_vanalysisaddr, qu.difficulty AS question_difficulty, qu.quesskill, qu.vdeoaddr,
       qu.description AS question_description, qu.splitscoretype AS question_splitscoretype,
       a.question_answer AS user_question_answer, a.dt, a.dn
FROM dwd_qz_member_paper_question a
JOIN course_dim co ON a.sitecourseid = co.sitecourseid AND a.dt = co.dt AND a.dn = co.dn
JOIN chapter_dim ch ON a.chapterid = ch.chapterid AND a.dt = ch.dt AND a.dn = ch.dn
JOIN major_dim ma ON a.majorid = ma.majorid AND a.dt = ma.dt AND a.dn = ma.dn
JOIN paper_dim pa ON a.paperviewid = pa.paperviewid AND a.dt = pa.dt AND a.dn = pa.dn
JOIN question_dim qu ON a.questionid = qu.questionid AND a.dt = qu.dt AND a.dn = qu.dn
