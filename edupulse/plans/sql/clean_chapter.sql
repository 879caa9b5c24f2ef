-- Clean rows of QzChapter.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzChapter.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.chapterid') AS "chapterid",
        json_extract_string(line, '$.chapterlistid') AS "chapterlistid",
        json_extract_string(line, '$.chaptername') AS "chaptername",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.showstatus') AS "showstatus",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.chapternum') AS "chapternum",
        json_extract_string(line, '$.outchapterid') AS "outchapterid",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "chapterid" IS NULL THEN 0 ELSE TRY_CAST("chapterid" AS INTEGER) END AS "chapterid",
       CASE WHEN "chapterlistid" IS NULL THEN 0 ELSE TRY_CAST("chapterlistid" AS INTEGER) END AS "chapterlistid",
       "chaptername",
       "sequence",
       "showstatus",
       "status",
       "creator",
       "createtime",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       CASE WHEN "chapternum" IS NULL THEN 0 ELSE TRY_CAST("chapternum" AS INTEGER) END AS "chapternum",
       CASE WHEN "outchapterid" IS NULL THEN 0 ELSE TRY_CAST("outchapterid" AS INTEGER) END AS "outchapterid",
       "dt",
       "dn"
FROM raw
WHERE ("chapterid" IS NULL OR (regexp_full_match("chapterid", '-?[0-9]+') AND TRY_CAST("chapterid" AS INTEGER) IS NOT NULL))
  AND ("chapterlistid" IS NULL OR (regexp_full_match("chapterlistid", '-?[0-9]+') AND TRY_CAST("chapterlistid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("chapternum" IS NULL OR (regexp_full_match("chapternum", '-?[0-9]+') AND TRY_CAST("chapternum" AS INTEGER) IS NOT NULL))
  AND ("outchapterid" IS NULL OR (regexp_full_match("outchapterid", '-?[0-9]+') AND TRY_CAST("outchapterid" AS INTEGER) IS NOT NULL))
