-- Clean rows of QzPoint.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzPoint.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.pointid') AS "pointid",
        json_extract_string(line, '$.courseid') AS "courseid",
        json_extract_string(line, '$.pointname') AS "pointname",
        json_extract_string(line, '$.pointyear') AS "pointyear",
        json_extract_string(line, '$.chapter') AS "chapter",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.modifystatus') AS "modifystatus",
        json_extract_string(line, '$.excisenum') AS "excisenum",
        json_extract_string(line, '$.pointlistid') AS "pointlistid",
        json_extract_string(line, '$.chapterid') AS "chapterid",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.pointdescribe') AS "pointdescribe",
        json_extract_string(line, '$.pointlevel') AS "pointlevel",
        json_extract_string(line, '$.typelist') AS "typelist",
        json_extract_string(line, '$.score') AS "score",
        json_extract_string(line, '$.thought') AS "thought",
        json_extract_string(line, '$.remid') AS "remid",
        json_extract_string(line, '$.pointnamelist') AS "pointnamelist",
        json_extract_string(line, '$.typelistids') AS "typelistids",
        json_extract_string(line, '$.pointlist') AS "pointlist",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "pointid" IS NULL THEN 0 ELSE TRY_CAST("pointid" AS INTEGER) END AS "pointid",
       CASE WHEN "courseid" IS NULL THEN 0 ELSE TRY_CAST("courseid" AS INTEGER) END AS "courseid",
       "pointname",
       "pointyear",
       "chapter",
       "creator",
       "createtime",
       "status",
       "modifystatus",
       CASE WHEN "excisenum" IS NULL THEN 0 ELSE TRY_CAST("excisenum" AS INTEGER) END AS "excisenum",
       CASE WHEN "pointlistid" IS NULL THEN 0 ELSE TRY_CAST("pointlistid" AS INTEGER) END AS "pointlistid",
       CASE WHEN "chapterid" IS NULL THEN 0 ELSE TRY_CAST("chapterid" AS INTEGER) END AS "chapterid",
       "sequence",
       "pointdescribe",
       "pointlevel",
       "typelist",
       TRY_CAST("score" AS DECIMAL(4, 1)) AS "score",
       "thought",
       "remid",
       "pointnamelist",
       "typelistids",
       "pointlist",
       "dt",
       "dn"
FROM raw
WHERE ("pointid" IS NULL OR (regexp_full_match("pointid", '-?[0-9]+') AND TRY_CAST("pointid" AS INTEGER) IS NOT NULL))
  AND ("courseid" IS NULL OR (regexp_full_match("courseid", '-?[0-9]+') AND TRY_CAST("courseid" AS INTEGER) IS NOT NULL))
  AND ("excisenum" IS NULL OR (regexp_full_match("excisenum", '-?[0-9]+') AND TRY_CAST("excisenum" AS INTEGER) IS NOT NULL))
  AND ("pointlistid" IS NULL OR (regexp_full_match("pointlistid", '-?[0-9]+') AND TRY_CAST("pointlistid" AS INTEGER) IS NOT NULL))
  AND ("chapterid" IS NULL OR (regexp_full_match("chapterid", '-?[0-9]+') AND TRY_CAST("chapterid" AS INTEGER) IS NOT NULL))
  AND TRY_CAST("score" AS DECIMAL(4, 1)) IS NOT NULL
