-- Clean rows of QzChapterList.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzChapterList.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.chapterlistid') AS "chapterlistid",
        json_extract_string(line, '$.chapterlistname') AS "chapterlistname",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.chapterallnum') AS "chapterallnum",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "chapterlistid" IS NULL THEN 0 ELSE TRY_CAST("chapterlistid" AS INTEGER) END AS "chapterlistid",
       "chapterlistname",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       CASE WHEN "chapterallnum" IS NULL THEN 0 ELSE TRY_CAST("chapterallnum" AS INTEGER) END AS "chapterallnum",
       "sequence",
       "status",
       "creator",
       "createtime",
       "dt",
       "dn"
FROM raw
WHERE ("chapterlistid" IS NULL OR (regexp_full_match("chapterlistid", '-?[0-9]+') AND TRY_CAST("chapterlistid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("chapterallnum" IS NULL OR (regexp_full_match("chapterallnum", '-?[0-9]+') AND TRY_CAST("chapterallnum" AS INTEGER) IS NOT NULL))
