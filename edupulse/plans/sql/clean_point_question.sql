-- Clean rows of QzPointQuestion.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzPointQuestion.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.pointid') AS "pointid",
        json_extract_string(line, '$.questionid') AS "questionid",
        coalesce(json_extract_string(line, '$.questtype'), json_extract_string(line, '$.questype')) AS "questype",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "pointid" IS NULL THEN 0 ELSE TRY_CAST("pointid" AS INTEGER) END AS "pointid",
       CASE WHEN "questionid" IS NULL THEN 0 ELSE TRY_CAST("questionid" AS INTEGER) END AS "questionid",
       CASE WHEN "questype" IS NULL THEN 0 ELSE TRY_CAST("questype" AS INTEGER) END AS "questype",
       "creator",
       "createtime",
       "dt",
       "dn"
FROM raw
WHERE ("pointid" IS NULL OR (regexp_full_match("pointid", '-?[0-9]+') AND TRY_CAST("pointid" AS INTEGER) IS NOT NULL))
  AND ("questionid" IS NULL OR (regexp_full_match("questionid", '-?[0-9]+') AND TRY_CAST("questionid" AS INTEGER) IS NOT NULL))
  AND ("questype" IS NULL OR (regexp_full_match("questype", '-?[0-9]+') AND TRY_CAST("questype" AS INTEGER) IS NOT NULL))
