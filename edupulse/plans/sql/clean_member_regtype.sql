-- Clean rows of memberRegtype.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero. Platform label from regsource.
WITH lines AS (
    SELECT line FROM member_logs WHERE file = 'memberRegtype.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.uid') AS "uid",
        json_extract_string(line, '$.appkey') AS "appkey",
        json_extract_string(line, '$.appregurl') AS "appregurl",
        json_extract_string(line, '$.bdp_uuid') AS "bdp_uuid",
        json_extract_string(line, '$.createtime') AS "createtime",
        coalesce(json_extract_string(line, '$.webA'), json_extract_string(line, '$.domain')) AS "domain",
        json_extract_string(line, '$.isranreg') AS "isranreg",
        json_extract_string(line, '$.regsource') AS "regsource",
        json_extract_string(line, '$.websiteid') AS "websiteid",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "uid" IS NULL THEN 0 ELSE TRY_CAST("uid" AS INTEGER) END AS "uid",
       "appkey",
       "appregurl",
       "bdp_uuid",
       "createtime",
       "domain",
       "isranreg",
       "regsource",
       CASE "regsource" WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS "regsourcename",
       CASE WHEN "websiteid" IS NULL THEN 0 ELSE TRY_CAST("websiteid" AS INTEGER) END AS "websiteid",
       "dt",
       "dn"
FROM raw
WHERE ("uid" IS NULL OR (regexp_full_match("uid", '-?[0-9]+') AND TRY_CAST("uid" AS INTEGER) IS NOT NULL))
  AND ("websiteid" IS NULL OR (regexp_full_match("websiteid", '-?[0-9]+') AND TRY_CAST("websiteid" AS INTEGER) IS NOT NULL))
