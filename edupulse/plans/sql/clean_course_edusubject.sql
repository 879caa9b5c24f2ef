-- Clean rows of QzCourseEduSubject.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzCourseEduSubject.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.courseeduid') AS "courseeduid",
        json_extract_string(line, '$.edusubjectid') AS "edusubjectid",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.majorid') AS "majorid",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "courseeduid" IS NULL THEN 0 ELSE TRY_CAST("courseeduid" AS INTEGER) END AS "courseeduid",
       CASE WHEN "edusubjectid" IS NULL THEN 0 ELSE TRY_CAST("edusubjectid" AS INTEGER) END AS "edusubjectid",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       "creator",
       "createtime",
       CASE WHEN "majorid" IS NULL THEN 0 ELSE TRY_CAST("majorid" AS INTEGER) END AS "majorid",
       "dt",
       "dn"
FROM raw
WHERE ("courseeduid" IS NULL OR (regexp_full_match("courseeduid", '-?[0-9]+') AND TRY_CAST("courseeduid" AS INTEGER) IS NOT NULL))
  AND ("edusubjectid" IS NULL OR (regexp_full_match("edusubjectid", '-?[0-9]+') AND TRY_CAST("edusubjectid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("majorid" IS NULL OR (regexp_full_match("majorid", '-?[0-9]+') AND TRY_CAST("majorid" AS INTEGER) IS NOT NULL))
