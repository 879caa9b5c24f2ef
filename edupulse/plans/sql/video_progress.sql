-- Total, effective and completed seconds per user and video. Each elementary
-- stretch between the video's endpoints goes to the earliest play (arrival
-- order) covering it; a play's new seconds are the stretches it gets.
WITH plays AS ({plays}),
points AS (
    SELECT DISTINCT userid, cwareid, videoid, ps AS x FROM plays WHERE pe > ps
    UNION SELECT DISTINCT userid, cwareid, videoid, pe AS x FROM plays WHERE pe > ps
), segments AS (
    SELECT userid, cwareid, videoid, x AS s, lead(x) OVER (PARTITION BY userid, cwareid, videoid ORDER BY x) AS e FROM points
), firsts AS (
    SELECT s.userid, s.cwareid, s.videoid, s.s, s.e,
           arg_min(struct_pack(p := p."partition", o := p."offset"), (p.arrival_ts, p."partition", p."offset")) AS owner
    FROM segments s JOIN plays p
      ON p.userid = s.userid AND p.cwareid = s.cwareid AND p.videoid = s.videoid AND p.ps <= s.s AND p.pe >= s.e
    WHERE s.e IS NOT NULL
    GROUP BY s.userid, s.cwareid, s.videoid, s.s, s.e
), news AS (
    SELECT owner.p AS "partition", owner.o AS "offset", sum(e - s) AS new FROM firsts GROUP BY 1, 2
)
SELECT userid, cwareid, videoid,
       sum((te - ts) // 1000)::BIGINT AS totaltime,
       sum(CASE WHEN pe > ps THEN ((te - ts) // 1000) * coalesce(n.new, 0) // (pe - ps) ELSE 0 END)::BIGINT AS effecttime,
       sum(coalesce(n.new, 0))::BIGINT AS completetime
FROM plays LEFT JOIN news n USING ("partition", "offset")
GROUP BY userid, cwareid, videoid
