-- Clean rows of QzPaperView.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzPaperView.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.paperviewid') AS "paperviewid",
        json_extract_string(line, '$.paperid') AS "paperid",
        json_extract_string(line, '$.paperviewname') AS "paperviewname",
        json_extract_string(line, '$.paperparam') AS "paperparam",
        json_extract_string(line, '$.openstatus') AS "openstatus",
        json_extract_string(line, '$.explainurl') AS "explainurl",
        json_extract_string(line, '$.iscontest') AS "iscontest",
        json_extract_string(line, '$.contesttime') AS "contesttime",
        json_extract_string(line, '$.conteststarttime') AS "conteststarttime",
        json_extract_string(line, '$.contestendtime') AS "contestendtime",
        json_extract_string(line, '$.contesttimelimit') AS "contesttimelimit",
        json_extract_string(line, '$.dayiid') AS "dayiid",
        json_extract_string(line, '$.status') AS "status",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.paperviewcatid') AS "paperviewcatid",
        json_extract_string(line, '$.modifystatus') AS "modifystatus",
        json_extract_string(line, '$.description') AS "description",
        json_extract_string(line, '$.papertype') AS "papertype",
        json_extract_string(line, '$.downurl') AS "downurl",
        json_extract_string(line, '$.paperuse') AS "paperuse",
        json_extract_string(line, '$.paperdifficult') AS "paperdifficult",
        json_extract_string(line, '$.testreport') AS "testreport",
        json_extract_string(line, '$.paperuseshow') AS "paperuseshow",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "paperviewid" IS NULL THEN 0 ELSE TRY_CAST("paperviewid" AS INTEGER) END AS "paperviewid",
       CASE WHEN "paperid" IS NULL THEN 0 ELSE TRY_CAST("paperid" AS INTEGER) END AS "paperid",
       "paperviewname",
       "paperparam",
       "openstatus",
       "explainurl",
       "iscontest",
       "contesttime",
       "conteststarttime",
       "contestendtime",
       "contesttimelimit",
       CASE WHEN "dayiid" IS NULL THEN 0 ELSE TRY_CAST("dayiid" AS INTEGER) END AS "dayiid",
       "status",
       "creator",
       "createtime",
       CASE WHEN "paperviewcatid" IS NULL THEN 0 ELSE TRY_CAST("paperviewcatid" AS INTEGER) END AS "paperviewcatid",
       "modifystatus",
       "description",
       "papertype",
       "downurl",
       "paperuse",
       "paperdifficult",
       "testreport",
       "paperuseshow",
       "dt",
       "dn"
FROM raw
WHERE ("paperviewid" IS NULL OR (regexp_full_match("paperviewid", '-?[0-9]+') AND TRY_CAST("paperviewid" AS INTEGER) IS NOT NULL))
  AND ("paperid" IS NULL OR (regexp_full_match("paperid", '-?[0-9]+') AND TRY_CAST("paperid" AS INTEGER) IS NOT NULL))
  AND ("dayiid" IS NULL OR (regexp_full_match("dayiid", '-?[0-9]+') AND TRY_CAST("dayiid" AS INTEGER) IS NOT NULL))
  AND ("paperviewcatid" IS NULL OR (regexp_full_match("paperviewcatid", '-?[0-9]+') AND TRY_CAST("paperviewcatid" AS INTEGER) IS NOT NULL))
