-- Play seconds, (te - ts) div 1000, summed per {key} over used plays: one JSON
-- object per (partition, offset) with integer fields and forward ranges.
WITH messages AS (
    SELECT DISTINCT "partition", "offset", value FROM play_msgs
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), raw AS (
    SELECT json_extract_string(value, '$.uid') AS uid, json_extract_string(value, '$.cwareid') AS cwareid,
           json_extract_string(value, '$.videoid') AS videoid, json_extract_string(value, '$.chapterid') AS chapterid,
           json_extract_string(value, '$.edutypeid') AS edutypeid, json_extract_string(value, '$.subjectid') AS subjectid,
           json_extract_string(value, '$.speed') AS speed, json_extract_string(value, '$.ps') AS ps,
           json_extract_string(value, '$.pe') AS pe, json_extract_string(value, '$.ts') AS ts,
           json_extract_string(value, '$.te') AS te, json_extract_string(value, '$.sourceType') AS sourcetype
    FROM messages
), typed AS (
    SELECT CAST(coalesce(chapterid, '0') AS INTEGER) AS chapterid, CAST(coalesce(cwareid, '0') AS INTEGER) AS cwareid,
           CAST(coalesce(edutypeid, '0') AS INTEGER) AS edutypeid, CAST(coalesce(subjectid, '0') AS INTEGER) AS subjectid,
           sourcetype, CAST(coalesce(ps, '0') AS INTEGER) AS ps, CAST(coalesce(pe, '0') AS INTEGER) AS pe,
           CAST(coalesce(ts, '0') AS BIGINT) AS ts, CAST(coalesce(te, '0') AS BIGINT) AS te
    FROM raw
    WHERE (uid IS NULL OR (regexp_full_match(uid, '-?[0-9]+') AND TRY_CAST(uid AS INTEGER) IS NOT NULL))
      AND (cwareid IS NULL OR (regexp_full_match(cwareid, '-?[0-9]+') AND TRY_CAST(cwareid AS INTEGER) IS NOT NULL))
      AND (videoid IS NULL OR (regexp_full_match(videoid, '-?[0-9]+') AND TRY_CAST(videoid AS INTEGER) IS NOT NULL))
      AND (chapterid IS NULL OR (regexp_full_match(chapterid, '-?[0-9]+') AND TRY_CAST(chapterid AS INTEGER) IS NOT NULL))
      AND (edutypeid IS NULL OR (regexp_full_match(edutypeid, '-?[0-9]+') AND TRY_CAST(edutypeid AS INTEGER) IS NOT NULL))
      AND (subjectid IS NULL OR (regexp_full_match(subjectid, '-?[0-9]+') AND TRY_CAST(subjectid AS INTEGER) IS NOT NULL))
      AND (speed IS NULL OR (regexp_full_match(speed, '-?[0-9]+') AND TRY_CAST(speed AS INTEGER) IS NOT NULL))
      AND (ps IS NULL OR (regexp_full_match(ps, '-?[0-9]+') AND TRY_CAST(ps AS INTEGER) IS NOT NULL))
      AND (pe IS NULL OR (regexp_full_match(pe, '-?[0-9]+') AND TRY_CAST(pe AS INTEGER) IS NOT NULL))
      AND (ts IS NULL OR (regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL))
      AND (te IS NULL OR (regexp_full_match(te, '-?[0-9]+') AND TRY_CAST(te AS BIGINT) IS NOT NULL))
)
SELECT {key}, sum((te - ts) // 1000)::BIGINT AS totaltime
FROM typed
WHERE pe >= ps AND te >= ts
GROUP BY 1
