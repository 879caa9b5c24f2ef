-- Highest and lowest score per paper view, site and day.
SELECT paperviewid, paperviewname, max(score) AS maxscore, min(score) AS minscore, dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dt, dn
