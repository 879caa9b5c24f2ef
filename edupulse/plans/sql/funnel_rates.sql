-- Course -> order -> payment conversion as whole percents, half to even.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM page_msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), ids AS (
    SELECT CASE WHEN regexp_full_match(json_extract_string(value, '$.last_page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.last_page_id') AS INTEGER) END AS last_page_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.page_id') AS INTEGER) END AS page_id,
           CASE WHEN regexp_full_match(json_extract_string(value, '$.next_page_id'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.next_page_id') AS INTEGER) END AS next_page_id
    FROM messages
), steps AS (
    SELECT s.page_id, s.step, count(i.page_id) AS num
    FROM (VALUES (1, 0), (2, 1), (3, 2)) AS s(page_id, step)
    LEFT JOIN (SELECT page_id FROM ids WHERE last_page_id IS NOT NULL AND page_id IS NOT NULL AND next_page_id IS NOT NULL) i
      ON i.page_id = s.page_id
    GROUP BY 1, 2
), paired AS (
    SELECT a.page_id, a.step, a.num, b.num AS prev FROM steps a LEFT JOIN steps b ON b.step = a.step - 1
)
SELECT page_id, num::BIGINT AS num,
       CASE WHEN step = 0 THEN '100%'
            WHEN prev = 0 THEN '0%'
            ELSE CAST((100 * num) // prev
                      + CASE WHEN 2 * ((100 * num) % prev) > prev THEN 1
                             WHEN 2 * ((100 * num) % prev) = prev AND ((100 * num) // prev) % 2 = 1 THEN 1
                             ELSE 0 END AS VARCHAR) || '%'
       END AS jump_rate
FROM paired
