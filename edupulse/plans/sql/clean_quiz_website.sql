-- Clean rows of QzWebsite.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzWebsite.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.siteid') AS "siteid",
        json_extract_string(line, '$.sitename') AS "sitename",
        json_extract_string(line, '$.domain') AS "domain",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.multicastserver') AS "multicastserver",
        json_extract_string(line, '$.templateserver') AS "templateserver",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.multicastgateway') AS "multicastgateway",
        json_extract_string(line, '$.multicastport') AS "multicastport",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "siteid" IS NULL THEN 0 ELSE TRY_CAST("siteid" AS INTEGER) END AS "siteid",
       "sitename",
       "domain",
       "sequence",
       "multicastserver",
       "templateserver",
       "status",
       "creator",
       "createtime",
       "multicastgateway",
       "multicastport",
       "dt",
       "dn"
FROM raw
WHERE ("siteid" IS NULL OR (regexp_full_match("siteid", '-?[0-9]+') AND TRY_CAST("siteid" AS INTEGER) IS NOT NULL))
