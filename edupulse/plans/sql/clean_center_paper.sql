-- Clean rows of QzCenterPaper.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzCenterPaper.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.paperviewid') AS "paperviewid",
        json_extract_string(line, '$.centerid') AS "centerid",
        json_extract_string(line, '$.openstatus') AS "openstatus",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "paperviewid" IS NULL THEN 0 ELSE TRY_CAST("paperviewid" AS INTEGER) END AS "paperviewid",
       CASE WHEN "centerid" IS NULL THEN 0 ELSE TRY_CAST("centerid" AS INTEGER) END AS "centerid",
       "openstatus",
       "sequence",
       "creator",
       "createtime",
       "dt",
       "dn"
FROM raw
WHERE ("paperviewid" IS NULL OR (regexp_full_match("paperviewid", '-?[0-9]+') AND TRY_CAST("paperviewid" AS INTEGER) IS NOT NULL))
  AND ("centerid" IS NULL OR (regexp_full_match("centerid", '-?[0-9]+') AND TRY_CAST("centerid" AS INTEGER) IS NOT NULL))
