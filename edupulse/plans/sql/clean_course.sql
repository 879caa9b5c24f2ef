-- Clean rows of QzCourse.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzCourse.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.majorid') AS "majorid",
        json_extract_string(line, '$.coursename') AS "coursename",
        json_extract_string(line, '$.coursechapter') AS "coursechapter",
        coalesce(json_extract_string(line, '$.sequnece'), json_extract_string(line, '$.sequence')) AS "sequence",
        json_extract_string(line, '$.isadvc') AS "isadvc",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.chapterlistid') AS "chapterlistid",
        json_extract_string(line, '$.pointlistid') AS "pointlistid",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       CASE WHEN "majorid" IS NULL THEN 0 ELSE TRY_CAST("majorid" AS INTEGER) END AS "majorid",
       "coursename",
       "coursechapter",
       "sequence",
       "isadvc",
       "creator",
       "createtime",
       "status",
       CASE WHEN "chapterlistid" IS NULL THEN 0 ELSE TRY_CAST("chapterlistid" AS INTEGER) END AS "chapterlistid",
       CASE WHEN "pointlistid" IS NULL THEN 0 ELSE TRY_CAST("pointlistid" AS INTEGER) END AS "pointlistid",
       "dt",
       "dn"
FROM raw
WHERE ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("majorid" IS NULL OR (regexp_full_match("majorid", '-?[0-9]+') AND TRY_CAST("majorid" AS INTEGER) IS NOT NULL))
  AND ("chapterlistid" IS NULL OR (regexp_full_match("chapterlistid", '-?[0-9]+') AND TRY_CAST("chapterlistid" AS INTEGER) IS NOT NULL))
  AND ("pointlistid" IS NULL OR (regexp_full_match("pointlistid", '-?[0-9]+') AND TRY_CAST("pointlistid" AS INTEGER) IS NOT NULL))
