-- The report columns of the wide answer table, over the clean quiz tables:
-- each answer joined to the five dimensions of its own day and site.
SELECT a.userid, a.paperviewid, pv.paperviewname, ch.chaptername, p.pointname, sc.sitecoursename, co.coursename,
       mj.majorname, mj.shortname, pp.papername, a.score, a.spendtime, a.questionid,
       a.question_answer AS user_question_answer, a.dt, a.dn
FROM dwd_qz_member_paper_question a
JOIN (dwd_qz_site_course sc
      JOIN dwd_qz_course co ON sc.courseid = co.courseid AND sc.dt = co.dt AND sc.dn = co.dn
      JOIN dwd_qz_course_edusubject e ON sc.courseid = e.courseid AND sc.dt = e.dt AND sc.dn = e.dn)
  ON a.sitecourseid = sc.sitecourseid AND a.dt = sc.dt AND a.dn = sc.dn
JOIN (dwd_qz_chapter ch
      JOIN dwd_qz_chapter_list cl ON ch.chapterlistid = cl.chapterlistid AND ch.dt = cl.dt AND ch.dn = cl.dn
      JOIN dwd_qz_point p ON ch.chapterid = p.chapterid AND ch.dt = p.dt AND ch.dn = p.dn
      JOIN dwd_qz_point_question pq ON p.pointid = pq.pointid AND p.dt = pq.dt AND p.dn = pq.dn)
  ON a.chapterid = ch.chapterid AND a.dt = ch.dt AND a.dn = ch.dn
JOIN (dwd_qz_major mj
      JOIN dwd_qz_website w ON mj.siteid = w.siteid AND mj.dt = w.dt AND mj.dn = w.dn
      JOIN dwd_qz_business b ON mj.businessid = b.businessid AND mj.dt = b.dt AND mj.dn = b.dn)
  ON a.majorid = mj.majorid AND a.dt = mj.dt AND a.dn = mj.dn
JOIN (dwd_qz_paper_view pv
      LEFT JOIN dwd_qz_center_paper cp ON pv.paperviewid = cp.paperviewid AND pv.dt = cp.dt AND pv.dn = cp.dn
      LEFT JOIN dwd_qz_center c ON cp.centerid = c.centerid AND pv.dt = c.dt AND pv.dn = c.dn
      JOIN dwd_qz_paper pp ON pv.paperid = pp.paperid AND pv.dt = pp.dt AND pv.dn = pp.dn)
  ON a.paperviewid = pv.paperviewid AND a.dt = pv.dt AND a.dn = pv.dn
JOIN (dwd_qz_question q
      JOIN dwd_qz_question_type t ON q.questypeid = t.questypeid AND q.dt = t.dt AND q.dn = t.dn)
  ON a.questionid = q.questionid AND a.dt = q.dt AND a.dn = q.dn
