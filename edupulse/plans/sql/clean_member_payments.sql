-- Clean rows of pcentermempaymoney.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM member_logs WHERE file = 'pcentermempaymoney.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.uid') AS "uid",
        json_extract_string(line, '$.paymoney') AS "paymoney",
        json_extract_string(line, '$.siteid') AS "siteid",
        json_extract_string(line, '$.vip_id') AS "vip_id",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "uid" IS NULL THEN 0 ELSE TRY_CAST("uid" AS INTEGER) END AS "uid",
       "paymoney",
       CASE WHEN "siteid" IS NULL THEN 0 ELSE TRY_CAST("siteid" AS INTEGER) END AS "siteid",
       CASE WHEN "vip_id" IS NULL THEN 0 ELSE TRY_CAST("vip_id" AS INTEGER) END AS "vip_id",
       "dt",
       "dn"
FROM raw
WHERE ("uid" IS NULL OR (regexp_full_match("uid", '-?[0-9]+') AND TRY_CAST("uid" AS INTEGER) IS NOT NULL))
  AND ("siteid" IS NULL OR (regexp_full_match("siteid", '-?[0-9]+') AND TRY_CAST("siteid" AS INTEGER) IS NOT NULL))
  AND ("vip_id" IS NULL OR (regexp_full_match("vip_id", '-?[0-9]+') AND TRY_CAST("vip_id" AS INTEGER) IS NOT NULL))
