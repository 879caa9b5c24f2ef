-- Running registrations per platform: one count per (partition, offset),
-- trailing tabs removed, exactly three tab-separated fields.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM register_msgs WHERE value IS NOT NULL
), fields AS (
    SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM messages
)
SELECT CASE f[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS app_name,
       count(*)::BIGINT AS num
FROM fields
WHERE len(f) = 3
GROUP BY 1
