WITH checked AS (
    SELECT "partition", "offset", "timestamp", try(decode(value)) AS text, value FROM log_envelopes
),
good AS (
    SELECT * FROM checked
    WHERE value IS NOT NULL AND text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
      AND json_type(text, '$.log') = 'VARCHAR'
)
SELECT DISTINCT CAST("partition" AS BIGINT) AS source_id, "offset" AS seq,
    json_extract_string(text, '$.log') AS log, "timestamp" AS broker_time
FROM good
