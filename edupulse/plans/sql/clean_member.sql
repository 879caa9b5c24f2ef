-- Clean rows of member.log: lines that are one JSON object; ints from integer
-- text (missing 0, other values reject the line); text as written; scores
-- decimal(4,1) half away from zero. Name, phone and password masked.
WITH lines AS (
    SELECT line FROM member_logs WHERE file = 'member.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(line, '$.uid') AS "uid",
        json_extract_string(line, '$.ad_id') AS "ad_id",
        json_extract_string(line, '$.birthday') AS "birthday",
        json_extract_string(line, '$.email') AS "email",
        json_extract_string(line, '$.fullname') AS "fullname",
        json_extract_string(line, '$.iconurl') AS "iconurl",
        json_extract_string(line, '$.lastlogin') AS "lastlogin",
        json_extract_string(line, '$.mailaddr') AS "mailaddr",
        json_extract_string(line, '$.memberlevel') AS "memberlevel",
        json_extract_string(line, '$.password') AS "password",
        json_extract_string(line, '$.paymoney') AS "paymoney",
        json_extract_string(line, '$.phone') AS "phone",
        json_extract_string(line, '$.qq') AS "qq",
        json_extract_string(line, '$.register') AS "register",
        json_extract_string(line, '$.regupdatetime') AS "regupdatetime",
        json_extract_string(line, '$.unitname') AS "unitname",
        json_extract_string(line, '$.userip') AS "userip",
        json_extract_string(line, '$.zipcode') AS "zipcode",
        json_extract_string(line, '$.dt') AS "dt",
        json_extract_string(line, '$.dn') AS "dn"
    FROM lines
)
SELECT CASE WHEN "uid" IS NULL THEN 0 ELSE TRY_CAST("uid" AS INTEGER) END AS "uid",
       CASE WHEN "ad_id" IS NULL THEN 0 ELSE TRY_CAST("ad_id" AS INTEGER) END AS "ad_id",
       "birthday",
       "email",
       CASE WHEN "fullname" IS NULL OR length("fullname") = 0 THEN NULL ELSE substring("fullname", 1, 1) || 'xx' END AS "fullname",
       "iconurl",
       "lastlogin",
       "mailaddr",
       "memberlevel",
       '******' AS "password",
       "paymoney",
       CASE WHEN "phone" IS NULL OR length("phone") < 11 THEN NULL ELSE substring("phone", 1, 3) || '*****' || substring("phone", 8, 4) END AS "phone",
       "qq",
       "register",
       "regupdatetime",
       "unitname",
       "userip",
       "zipcode",
       "dt",
       "dn"
FROM raw
WHERE ("uid" IS NULL OR (regexp_full_match("uid", '-?[0-9]+') AND TRY_CAST("uid" AS INTEGER) IS NOT NULL))
  AND ("ad_id" IS NULL OR (regexp_full_match("ad_id", '-?[0-9]+') AND TRY_CAST("ad_id" AS INTEGER) IS NOT NULL))
