-- Clean rows of QzQuestionType.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzQuestionType.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.quesviewtype') AS "quesviewtype",
        json_extract_string(line, '$.viewtypename') AS "viewtypename",
        json_extract_string(line, '$.questypeid') AS "questypeid",
        json_extract_string(line, '$.description') AS "description",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.papertypename') AS "papertypename",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.remark') AS "remark",
        json_extract_string(line, '$.splitscoretype') AS "splitscoretype",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "quesviewtype" IS NULL THEN 0 ELSE TRY_CAST("quesviewtype" AS INTEGER) END AS "quesviewtype",
       "viewtypename",
       CASE WHEN "questypeid" IS NULL THEN 0 ELSE TRY_CAST("questypeid" AS INTEGER) END AS "questypeid",
       "description",
       "status",
       "creator",
       "createtime",
       "papertypename",
       "sequence",
       "remark",
       "splitscoretype",
       "dt",
       "dn"
FROM raw
WHERE ("quesviewtype" IS NULL OR (regexp_full_match("quesviewtype", '-?[0-9]+') AND TRY_CAST("quesviewtype" AS INTEGER) IS NOT NULL))
  AND ("questypeid" IS NULL OR (regexp_full_match("questypeid", '-?[0-9]+') AND TRY_CAST("questypeid" AS INTEGER) IS NOT NULL))
