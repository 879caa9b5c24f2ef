-- Kept page views: one JSON object whose three page ids are integers or integer text; other fields text ('' when absent).
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM page_msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), raw AS (
    SELECT "partition", "offset",
           coalesce(json_extract_string(value, '$.uid'), '') AS uid,
           coalesce(json_extract_string(value, '$.app_id'), '') AS app_id,
           coalesce(json_extract_string(value, '$.device_id'), '') AS device_id,
           coalesce(json_extract_string(value, '$.ip'), '') AS ip,
           json_extract_string(value, '$.last_page_id') AS l, json_extract_string(value, '$.page_id') AS p,
           json_extract_string(value, '$.next_page_id') AS n
    FROM messages
)
SELECT "partition", "offset", uid, app_id, device_id, ip, TRY_CAST(l AS INTEGER) AS last_page_id,
       TRY_CAST(p AS INTEGER) AS page_id, TRY_CAST(n AS INTEGER) AS next_page_id
FROM raw
WHERE regexp_full_match(l, '-?[0-9]+') AND TRY_CAST(l AS INTEGER) IS NOT NULL
  AND regexp_full_match(p, '-?[0-9]+') AND TRY_CAST(p AS INTEGER) IS NOT NULL
  AND regexp_full_match(n, '-?[0-9]+') AND TRY_CAST(n AS INTEGER) IS NOT NULL
