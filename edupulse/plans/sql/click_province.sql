-- Province of each kept page view's IPv4 address; 'unknown' when empty, malformed or unmatched.
WITH views AS ({parse_page_views}),
addressed AS (
    SELECT "partition", "offset", ip, regexp_replace(ip, '^\s+|\s+$', '', 'g') AS t FROM views
), valued AS (
    SELECT "partition", "offset", ip,
           CASE WHEN regexp_full_match(t, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
                 AND list_max(list_transform(string_split(t, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
                 AND list_count(list_filter(string_split(t, '.'), lambda x: TRY_CAST(x AS INTEGER) IS NULL)) = 0
                THEN list_reduce(list_transform(string_split(t, '.'), lambda x: TRY_CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
           END AS addr
    FROM addressed
)
SELECT v."partition", v."offset", v.ip, coalesce(r.province, 'unknown') AS province
FROM valued v LEFT JOIN ip_ranges r ON v.addr BETWEEN r.ip_start AND r.ip_end
