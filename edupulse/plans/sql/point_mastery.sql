-- Attempts, distinct questions, correct answers and exact half-up rates per
-- (user, course, point) from six-field answer messages.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM quiz_msgs WHERE value IS NOT NULL
), fields AS (
    SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM messages
), answers AS (
    SELECT CAST(f[1] AS INTEGER) AS userid, CAST(f[2] AS INTEGER) AS courseid, CAST(f[3] AS INTEGER) AS pointid,
           CAST(f[4] AS INTEGER) AS questionid, f[5] AS istrue, f[6] AS createtime
    FROM fields
    WHERE len(f) = 6
      AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
), agg AS (
    SELECT userid, courseid, pointid, count(*) AS s, count(DISTINCT questionid) AS c,
           count(*) FILTER (WHERE istrue = '1') AS t, min(createtime) AS mn, max(createtime) AS mx
    FROM answers GROUP BY 1, 2, 3
)
SELECT userid, courseid, pointid, s::BIGINT AS qz_sum, c::BIGINT AS qz_count, t::BIGINT AS qz_istrue,
       (((200 * t + s) // (2 * s)) / 100)::DECIMAL(4, 2) AS correct_rate,
       (((200 * c * t + 30 * s) // (60 * s)) / 100)::DECIMAL(4, 2) AS mastery_rate,
       mn AS createtime, mx AS updatetime
FROM agg
