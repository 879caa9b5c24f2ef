-- Mean score and answer time per paper view, site and day, rounded half away
-- from zero to one place in integer arithmetic (tenths).
WITH sums AS (
    SELECT paperviewid, paperviewname, dt, dn,
           sum((score * 10)::BIGINT) AS s, count(score) AS ns, sum(spendtime::BIGINT) AS t, count(spendtime) AS nt
    FROM detail GROUP BY paperviewid, paperviewname, dt, dn
)
SELECT paperviewid, paperviewname,
       ((CASE WHEN s >= 0 THEN (2 * s + ns) // (2 * ns) ELSE -((2 * (-s) + ns) // (2 * ns)) END) / 10)::DECIMAL(4, 1) AS avgscore,
       ((CASE WHEN t >= 0 THEN (20 * t + nt) // (2 * nt) ELSE -((20 * (-t) + nt) // (2 * nt)) END) / 10)::DECIMAL(10, 1) AS avgspendtime,
       dt, dn
FROM sums
