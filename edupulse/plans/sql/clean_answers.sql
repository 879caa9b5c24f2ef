-- Clean rows of QzMemberPaperQuestion.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM answer_log WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.userid') AS "userid",
        json_extract_string(line, '$.paperviewid') AS "paperviewid",
        json_extract_string(line, '$.chapterid') AS "chapterid",
        json_extract_string(line, '$.sitecourseid') AS "sitecourseid",
        json_extract_string(line, '$.questionid') AS "questionid",
        json_extract_string(line, '$.majorid') AS "majorid",
        json_extract_string(line, '$.useranswer') AS "useranswer",
        json_extract_string(line, '$.istrue') AS "istrue",
        json_extract_string(line, '$.lasttime') AS "lasttime",
        json_extract_string(line, '$.opertype') AS "opertype",
        json_extract_string(line, '$.paperid') AS "paperid",
        json_extract_string(line, '$.spendtime') AS "spendtime",
        json_extract_string(line, '$.score') AS "score",
        json_extract_string(line, '$.question_answer') AS "question_answer",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "userid" IS NULL THEN 0 ELSE TRY_CAST("userid" AS INTEGER) END AS "userid",
       CASE WHEN "paperviewid" IS NULL THEN 0 ELSE TRY_CAST("paperviewid" AS INTEGER) END AS "paperviewid",
       CASE WHEN "chapterid" IS NULL THEN 0 ELSE TRY_CAST("chapterid" AS INTEGER) END AS "chapterid",
       CASE WHEN "sitecourseid" IS NULL THEN 0 ELSE TRY_CAST("sitecourseid" AS INTEGER) END AS "sitecourseid",
       CASE WHEN "questionid" IS NULL THEN 0 ELSE TRY_CAST("questionid" AS INTEGER) END AS "questionid",
       CASE WHEN "majorid" IS NULL THEN 0 ELSE TRY_CAST("majorid" AS INTEGER) END AS "majorid",
       "useranswer",
       "istrue",
       "lasttime",
       "opertype",
       CASE WHEN "paperid" IS NULL THEN 0 ELSE TRY_CAST("paperid" AS INTEGER) END AS "paperid",
       CASE WHEN "spendtime" IS NULL THEN 0 ELSE TRY_CAST("spendtime" AS INTEGER) END AS "spendtime",
       TRY_CAST("score" AS DECIMAL(4, 1)) AS "score",
       CASE WHEN "question_answer" IS NULL THEN 0 ELSE TRY_CAST("question_answer" AS INTEGER) END AS "question_answer",
       "dt",
       "dn"
FROM raw
WHERE ("userid" IS NULL OR (regexp_full_match("userid", '-?[0-9]+') AND TRY_CAST("userid" AS INTEGER) IS NOT NULL))
  AND ("paperviewid" IS NULL OR (regexp_full_match("paperviewid", '-?[0-9]+') AND TRY_CAST("paperviewid" AS INTEGER) IS NOT NULL))
  AND ("chapterid" IS NULL OR (regexp_full_match("chapterid", '-?[0-9]+') AND TRY_CAST("chapterid" AS INTEGER) IS NOT NULL))
  AND ("sitecourseid" IS NULL OR (regexp_full_match("sitecourseid", '-?[0-9]+') AND TRY_CAST("sitecourseid" AS INTEGER) IS NOT NULL))
  AND ("questionid" IS NULL OR (regexp_full_match("questionid", '-?[0-9]+') AND TRY_CAST("questionid" AS INTEGER) IS NOT NULL))
  AND ("majorid" IS NULL OR (regexp_full_match("majorid", '-?[0-9]+') AND TRY_CAST("majorid" AS INTEGER) IS NOT NULL))
  AND ("paperid" IS NULL OR (regexp_full_match("paperid", '-?[0-9]+') AND TRY_CAST("paperid" AS INTEGER) IS NOT NULL))
  AND ("spendtime" IS NULL OR (regexp_full_match("spendtime", '-?[0-9]+') AND TRY_CAST("spendtime" AS INTEGER) IS NOT NULL))
  AND TRY_CAST("score" AS DECIMAL(4, 1)) IS NOT NULL
  AND ("question_answer" IS NULL OR (regexp_full_match("question_answer", '-?[0-9]+') AND TRY_CAST("question_answer" AS INTEGER) IS NOT NULL))
