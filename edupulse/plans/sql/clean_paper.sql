-- Clean rows of QzPaper.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzPaper.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.paperid') AS "paperid",
        json_extract_string(line, '$.papercatid') AS "papercatid",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.paperyear') AS "paperyear",
        json_extract_string(line, '$.chapter') AS "chapter",
        json_extract_string(line, '$.suitnum') AS "suitnum",
        json_extract_string(line, '$.papername') AS "papername",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.totalscore') AS "totalscore",
        json_extract_string(line, '$.chapterid') AS "chapterid",
        json_extract_string(line, '$.chapterlistid') AS "chapterlistid",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "paperid" IS NULL THEN 0 ELSE TRY_CAST("paperid" AS INTEGER) END AS "paperid",
       CASE WHEN "papercatid" IS NULL THEN 0 ELSE TRY_CAST("papercatid" AS INTEGER) END AS "papercatid",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       "paperyear",
       "chapter",
       "suitnum",
       "papername",
       "status",
       "creator",
       "createtime",
       TRY_CAST("totalscore" AS DECIMAL(4, 1)) AS "totalscore",
       CASE WHEN "chapterid" IS NULL THEN 0 ELSE TRY_CAST("chapterid" AS INTEGER) END AS "chapterid",
       CASE WHEN "chapterlistid" IS NULL THEN 0 ELSE TRY_CAST("chapterlistid" AS INTEGER) END AS "chapterlistid",
       "dt",
       "dn"
FROM raw
WHERE ("paperid" IS NULL OR (regexp_full_match("paperid", '-?[0-9]+') AND TRY_CAST("paperid" AS INTEGER) IS NOT NULL))
  AND ("papercatid" IS NULL OR (regexp_full_match("papercatid", '-?[0-9]+') AND TRY_CAST("papercatid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND TRY_CAST("totalscore" AS DECIMAL(4, 1)) IS NOT NULL
  AND ("chapterid" IS NULL OR (regexp_full_match("chapterid", '-?[0-9]+') AND TRY_CAST("chapterid" AS INTEGER) IS NOT NULL))
  AND ("chapterlistid" IS NULL OR (regexp_full_match("chapterlistid", '-?[0-9]+') AND TRY_CAST("chapterlistid" AS INTEGER) IS NOT NULL))
