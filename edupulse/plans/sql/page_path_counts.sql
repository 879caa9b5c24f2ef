-- Used page views per page with the smallest (last_page_id, next_page_id) pair.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM page_msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), ids AS (
    SELECT CASE WHEN regexp_full_match(json_extract_string(value, '$.last_page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.last_page_id') AS INTEGER) END AS last_page_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.page_id') AS INTEGER) END AS page_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.next_page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.next_page_id') AS INTEGER) END AS next_page_id
    FROM messages
), used AS (
    SELECT * FROM ids WHERE last_page_id IS NOT NULL AND page_id IS NOT NULL AND next_page_id IS NOT NULL
), pairs AS (
    SELECT page_id, min(struct_pack(l := last_page_id, n := next_page_id)) AS p, count(*) AS num FROM used GROUP BY page_id
)
SELECT page_id, p.l AS last_page_id, p.n AS next_page_id, num::BIGINT AS num FROM pairs
