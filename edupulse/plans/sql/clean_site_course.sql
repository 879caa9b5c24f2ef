-- Clean rows of QzSiteCourse.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzSiteCourse.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.sitecourseid') AS "sitecourseid",
        json_extract_string(line, '$.siteid') AS "siteid",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.sitecoursename') AS "sitecoursename",
        json_extract_string(line, '$.coursechapter') AS "coursechapter",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.helppaperstatus') AS "helppaperstatus",
        json_extract_string(line, '$.servertype') AS "servertype",
        json_extract_string(line, '$.boardid') AS "boardid",
        json_extract_string(line, '$.showstatus') AS "showstatus",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "sitecourseid" IS NULL THEN 0 ELSE TRY_CAST("sitecourseid" AS INTEGER) END AS "sitecourseid",
       CASE WHEN "siteid" IS NULL THEN 0 ELSE TRY_CAST("siteid" AS INTEGER) END AS "siteid",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       "sitecoursename",
       "coursechapter",
       "sequence",
       "status",
       "creator",
       "createtime",
       "helppaperstatus",
       "servertype",
       CASE WHEN "boardid" IS NULL THEN 0 ELSE TRY_CAST("boardid" AS INTEGER) END AS "boardid",
       "showstatus",
       "dt",
       "dn"
FROM raw
WHERE ("sitecourseid" IS NULL OR (regexp_full_match("sitecourseid", '-?[0-9]+') AND TRY_CAST("sitecourseid" AS INTEGER) IS NOT NULL))
  AND ("siteid" IS NULL OR (regexp_full_match("siteid", '-?[0-9]+') AND TRY_CAST("siteid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("boardid" IS NULL OR (regexp_full_match("boardid", '-?[0-9]+') AND TRY_CAST("boardid" AS INTEGER) IS NOT NULL))
