-- Kept answer messages: six tab-separated fields, the first four 32-bit integer text.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM quiz_msgs WHERE value IS NOT NULL
), fields AS (
    SELECT "partition", "offset", string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM messages
)
SELECT "partition", "offset", TRY_CAST(f[1] AS INTEGER) AS userid, TRY_CAST(f[2] AS INTEGER) AS courseid,
       TRY_CAST(f[3] AS INTEGER) AS pointid, TRY_CAST(f[4] AS INTEGER) AS questionid, f[5] AS istrue, f[6] AS createtime
FROM fields
WHERE len(f) = 6
  AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
