-- Merged watched ranges per user and video (overlapping or touching merge), as 'start-end' text.
WITH plays AS ({plays}),
ranges AS (SELECT DISTINCT userid, cwareid, videoid, ps, pe FROM plays),
flagged AS (
    SELECT *, CASE WHEN max(pe) OVER (PARTITION BY userid, cwareid, videoid ORDER BY ps, pe
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= ps THEN 0 ELSE 1 END AS starts
    FROM ranges
), islands AS (
    SELECT *, sum(starts) OVER (PARTITION BY userid, cwareid, videoid ORDER BY ps, pe
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM flagged
), merged AS (
    SELECT userid, cwareid, videoid, min(ps) AS s, max(pe) AS e FROM islands GROUP BY userid, cwareid, videoid, island
)
SELECT userid, cwareid, videoid, string_agg(s::VARCHAR || '-' || e::VARCHAR, ',' ORDER BY s) AS play_interval
FROM merged GROUP BY userid, cwareid, videoid
