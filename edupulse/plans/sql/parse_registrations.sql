-- Kept registrations: three tab-separated fields after trailing tabs are removed, with the platform label.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", arrival_ts, value FROM register_msgs WHERE value IS NOT NULL
), fields AS (
    SELECT "partition", "offset", arrival_ts, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM messages
)
SELECT "partition", "offset", arrival_ts::TIMESTAMP AS arrival_ts, f[1] AS uid,
       CASE f[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS app_name, f[3] AS createtime
FROM fields
WHERE len(f) = 3
