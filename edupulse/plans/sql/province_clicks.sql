-- Used page views per province of their IPv4 address (inclusive ranges);
-- empty, malformed or unmatched addresses count as 'unknown'.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM page_msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), views AS (
    SELECT regexp_replace(coalesce(json_extract_string(value, '$.ip'), ''), '^\s+|\s+$', '', 'g') AS ip
    FROM messages
    WHERE regexp_full_match(json_extract_string(value, '$.last_page_id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(value, '$.last_page_id') AS INTEGER) IS NOT NULL
      AND regexp_full_match(json_extract_string(value, '$.page_id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(value, '$.page_id') AS INTEGER) IS NOT NULL
      AND regexp_full_match(json_extract_string(value, '$.next_page_id'), '-?[0-9]+') AND TRY_CAST(json_extract_string(value, '$.next_page_id') AS INTEGER) IS NOT NULL
), addressed AS (
    SELECT row_number() OVER () AS id,
           CASE WHEN regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                 AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
                 AND list_count(list_filter(string_split(ip, '.'), lambda x: TRY_CAST(x AS INTEGER) IS NULL)) = 0
                THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
           END AS addr
    FROM views
)
SELECT coalesce(r.province, 'unknown') AS province, count(*)::BIGINT AS num
FROM addressed a LEFT JOIN ip_ranges r ON a.addr BETWEEN r.ip_start AND r.ip_end
GROUP BY 1
