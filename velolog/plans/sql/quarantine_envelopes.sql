WITH checked AS (
    SELECT "partition", "offset", value, try(decode(value)) AS text FROM log_envelopes
),
reasons AS (
    SELECT "partition", "offset", value, CASE
        WHEN value IS NULL THEN 'null_value'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN NOT json_valid(text) OR json_type(text) <> 'OBJECT' THEN 'not_json'
        WHEN json_type(text, '$.log') IS DISTINCT FROM 'VARCHAR' THEN 'no_log'
        END AS reason
    FROM checked
)
SELECT DISTINCT "partition", "offset", reason, value AS raw_value FROM reasons WHERE reason IS NOT NULL
