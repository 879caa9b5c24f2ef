-- Clean rows of pcenterMemViplevel.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'pcenterMemViplevel.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.vip_id') AS "vip_id",
        json_extract_string(line, '$.vip_level') AS "vip_level",
        json_extract_string(line, '$.start_time') AS "start_time",
        json_extract_string(line, '$.end_time') AS "end_time",
        json_extract_string(line, '$.last_modify_time') AS "last_modify_time",
        json_extract_string(line, '$.max_free') AS "max_free",
        json_extract_string(line, '$.min_free') AS "min_free",
        json_extract_string(line, '$.next_level') AS "next_level",
        json_extract_string(line, '$.operator') AS "operator",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "vip_id" IS NULL THEN 0 ELSE TRY_CAST("vip_id" AS INTEGER) END AS "vip_id",
       "vip_level",
       "start_time",
       "end_time",
       "last_modify_time",
       "max_free",
       "min_free",
       "next_level",
       "operator",
       "dn"
FROM raw
WHERE ("vip_id" IS NULL OR (regexp_full_match("vip_id", '-?[0-9]+') AND TRY_CAST("vip_id" AS INTEGER) IS NOT NULL))
