-- Clean rows of QzCenter.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero.
WITH lines AS (
    SELECT line FROM dim_logs WHERE file = 'QzCenter.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.centerid') AS "centerid",
        json_extract_string(line, '$.centername') AS "centername",
        json_extract_string(line, '$.centeryear') AS "centeryear",
        json_extract_string(line, '$.centertype') AS "centertype",
        json_extract_string(line, '$.openstatus') AS "openstatus",
        json_extract_string(line, '$.centerparam') AS "centerparam",
        json_extract_string(line, '$.description') AS "description",
        json_extract_string(line, '$.creator') AS "creator",
        json_extract_string(line, '$.createtime') AS "createtime",
        json_extract_string(line, '$.sequence') AS "sequence",
        json_extract_string(line, '$.provideuser') AS "provideuser",
        json_extract_string(line, '$.centerviewtype') AS "centerviewtype",
        json_extract_string(line, '$.stage') AS "stage",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "centerid" IS NULL THEN 0 ELSE TRY_CAST("centerid" AS INTEGER) END AS "centerid",
       "centername",
       "centeryear",
       "centertype",
       "openstatus",
       "centerparam",
       "description",
       "creator",
       "createtime",
       "sequence",
       "provideuser",
       "centerviewtype",
       "stage",
       "dt",
       "dn"
FROM raw
WHERE ("centerid" IS NULL OR (regexp_full_match("centerid", '-?[0-9]+') AND TRY_CAST("centerid" AS INTEGER) IS NOT NULL))
