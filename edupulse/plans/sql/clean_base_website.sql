-- Clean rows of baswewebsite.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'baswewebsite.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.siteid') AS "siteid",
        json_extract_string(line, '$.sitename') AS "sitename",
        json_extract_string(line, '$.siteurl') AS "siteurl",
        json_extract_string(line, '$.delete') AS "delete",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "siteid" IS NULL THEN 0 ELSE TRY_CAST("siteid" AS INTEGER) END AS "siteid",
       "sitename",
       "siteurl",
       CASE WHEN "delete" IS NULL THEN 0 ELSE TRY_CAST("delete" AS INTEGER) END AS "delete",
       "createtime",
       "creator",
       "dn"
FROM raw
WHERE ("siteid" IS NULL OR (regexp_full_match("siteid", '-?[0-9]+') AND TRY_CAST("siteid" AS INTEGER) IS NOT NULL))
  AND ("delete" IS NULL OR (regexp_full_match("delete", '-?[0-9]+') AND TRY_CAST("delete" AS INTEGER) IS NOT NULL))
