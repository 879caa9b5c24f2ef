-- Clean rows of QzQuestion.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzQuestion.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.questionid') AS "questionid",
        json_extract_string(line, '$.parentid') AS "parentid",
        json_extract_string(line, '$.questypeid') AS "questypeid",
        json_extract_string(line, '$.quesviewtype') AS "quesviewtype",
        json_extract_string(line, '$.content') AS "content",
        json_extract_string(line, '$.answer') AS "answer",
        json_extract_string(line, '$.analysis') AS "analysis",
        json_extract_string(line, '$.limitminute') AS "limitminute",
        json_extract_string(line, '$.score') AS "score",
        json_extract_string(line, '$.splitscore') AS "splitscore",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.optnum') AS "optnum",
        json_extract_string(line, '$.lecture') AS "lecture",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.modifystatus') AS "modifystatus",
        json_extract_string(line, '$.attanswer') AS "attanswer",
        json_extract_string(line, '$.questag') AS "questag",
        json_extract_string(line, '$.vanalysisaddr') AS "vanalysisaddr",
        json_extract_string(line, '$.difficulty') AS "difficulty",
        json_extract_string(line, '$.quesskill') AS "quesskill",
        json_extract_string(line, '$.vdeoaddr') AS "vdeoaddr",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "questionid" IS NULL THEN 0 ELSE TRY_CAST("questionid" AS INTEGER) END AS "questionid",
       CASE WHEN "parentid" IS NULL THEN 0 ELSE TRY_CAST("parentid" AS INTEGER) END AS "parentid",
       CASE WHEN "questypeid" IS NULL THEN 0 ELSE TRY_CAST("questypeid" AS INTEGER) END AS "questypeid",
       CASE WHEN "quesviewtype" IS NULL THEN 0 ELSE TRY_CAST("quesviewtype" AS INTEGER) END AS "quesviewtype",
       "content",
       "answer",
       "analysis",
       "limitminute",
       coalesce(TRY_CAST("score" AS DECIMAL(4, 1)), 0.0::DECIMAL(4, 1)) AS "score",
       coalesce(TRY_CAST("splitscore" AS DECIMAL(4, 1)), 0.0::DECIMAL(4, 1)) AS "splitscore",
       "status",
       CASE WHEN "optnum" IS NULL THEN 0 ELSE TRY_CAST("optnum" AS INTEGER) END AS "optnum",
       "lecture",
       "creator",
       "createtime",
       "modifystatus",
       "attanswer",
       "questag",
       "vanalysisaddr",
       "difficulty",
       "quesskill",
       "vdeoaddr",
       "dt",
       "dn"
FROM raw
WHERE ("questionid" IS NULL OR (regexp_full_match("questionid", '-?[0-9]+') AND TRY_CAST("questionid" AS INTEGER) IS NOT NULL))
  AND ("parentid" IS NULL OR (regexp_full_match("parentid", '-?[0-9]+') AND TRY_CAST("parentid" AS INTEGER) IS NOT NULL))
  AND ("questypeid" IS NULL OR (regexp_full_match("questypeid", '-?[0-9]+') AND TRY_CAST("questypeid" AS INTEGER) IS NOT NULL))
  AND ("quesviewtype" IS NULL OR (regexp_full_match("quesviewtype", '-?[0-9]+') AND TRY_CAST("quesviewtype" AS INTEGER) IS NOT NULL))
  AND ("score" IS NULL OR TRY_CAST("score" AS DECIMAL(4, 1)) IS NOT NULL)
  AND ("splitscore" IS NULL OR TRY_CAST("splitscore" AS DECIMAL(4, 1)) IS NOT NULL)
  AND ("optnum" IS NULL OR (regexp_full_match("optnum", '-?[0-9]+') AND TRY_CAST("optnum" AS INTEGER) IS NOT NULL))
