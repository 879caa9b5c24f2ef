-- Rows holding one of the three lowest distinct scores per day and paper view, null first, sites together.
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname,
       papername, score, rk::INTEGER AS rk, dt, dn
FROM (SELECT *, dense_rank() OVER (PARTITION BY dt, paperviewid ORDER BY score ASC NULLS FIRST) AS rk FROM detail)
WHERE rk <= 3
