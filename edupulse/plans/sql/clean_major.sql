-- Clean rows of QzMajor.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzMajor.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.majorid') AS "majorid",
        json_extract_string(line, '$.businessid') AS "businessid",
        json_extract_string(line, '$.siteid') AS "siteid",
        json_extract_string(line, '$.majorname') AS "majorname",
        json_extract_string(line, '$.shortname') AS "shortname",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.columm_sitetype') AS "columm_sitetype",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "majorid" IS NULL THEN 0 ELSE TRY_CAST("majorid" AS INTEGER) END AS "majorid",
       CASE WHEN "businessid" IS NULL THEN 0 ELSE TRY_CAST("businessid" AS INTEGER) END AS "businessid",
       CASE WHEN "siteid" IS NULL THEN 0 ELSE TRY_CAST("siteid" AS INTEGER) END AS "siteid",
       "majorname",
       "shortname",
       "status",
       "sequence",
       "creator",
       "createtime",
       "columm_sitetype",
       "dt",
       "dn"
FROM raw
WHERE ("majorid" IS NULL OR (regexp_full_match("majorid", '-?[0-9]+') AND TRY_CAST("majorid" AS INTEGER) IS NOT NULL))
  AND ("businessid" IS NULL OR (regexp_full_match("businessid", '-?[0-9]+') AND TRY_CAST("businessid" AS INTEGER) IS NOT NULL))
  AND ("siteid" IS NULL OR (regexp_full_match("siteid", '-?[0-9]+') AND TRY_CAST("siteid" AS INTEGER) IS NOT NULL))
