-- Distinct question ids per user, course and point, ascending, with their number and first and last times.
WITH answers AS ({parse_quiz_answers})
SELECT userid, courseid, pointid, list_sort(list_distinct(list(questionid))) AS questionids,
       count(DISTINCT questionid)::INTEGER AS qz_count, min(createtime) AS createtime, max(createtime) AS updatetime
FROM answers GROUP BY userid, courseid, pointid
