-- Adverts: JSON-object lines of baseadlog.log; adid an integer (missing 0).
SELECT CASE WHEN json_extract_string(line, '$.adid') IS NULL THEN 0
            ELSE CAST(json_extract_string(line, '$.adid') AS INTEGER) END AS adid,
       json_extract_string(line, '$.adname') AS adname,
       json_extract_string(line, '$.dn') AS dn
FROM dim_logs
WHERE file = 'baseadlog.log' AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND (json_extract_string(line, '$.adid') IS NULL
       OR (regexp_full_match(json_extract_string(line, '$.adid'), '-?[0-9]+')
           AND TRY_CAST(json_extract_string(line, '$.adid') AS INTEGER) IS NOT NULL))
