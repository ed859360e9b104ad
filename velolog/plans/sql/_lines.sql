-- fragment: distinct non-NULL lines of bike_logs with readings, flags and profile fields
lines AS (
    SELECT source_id, seq, any_value(log) AS log
    FROM bike_logs WHERE log IS NOT NULL GROUP BY source_id, seq
),
parsed AS (
    SELECT *,
        contains(log, 'new ride') AS is_new_ride,
        contains(log, 'INFO') AS is_info,
        contains(log, 'SYSTEM') AS is_system,
        contains(log, 'beginning of main') AND NOT contains(log, 'new ride') AS is_end,
        TRY_CAST(NULLIF(regexp_extract(log, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})', 1), '') AS TIMESTAMP) AS time,
        TRY_CAST(NULLIF(regexp_extract(log, 'duration = ([0-9]*)', 1), '') AS BIGINT) AS duration_secs,
        NULLIF(TRY_CAST(NULLIF(regexp_extract(log, 'hrt = ([0-9]*)', 1), '') AS BIGINT), 0) AS heart_rate,
        TRY_CAST(NULLIF(regexp_extract(log, 'hrt = ([0-9]*)', 1), '') AS BIGINT) AS raw_heart_rate,
        TRY_CAST(NULLIF(regexp_extract(log, 'resistance = ([0-9]*)', 1), '') AS BIGINT) AS resistance,
        TRY_CAST(NULLIF(regexp_extract(log, 'rpm = ([0-9]*)', 1), '') AS BIGINT) AS rpm,
        TRY_CAST(NULLIF(regexp_extract(CASE WHEN instr(log, 'power = ') > 0 THEN substr(log, instr(log, 'power = ') + 8) END,
            '(?s)^([0-9]*.[0-9]{8})', 1), '') AS DECIMAL(18, 8)) AS power,
        CASE WHEN instr(log, 'data = ') > 0 THEN
            NULLIF(regexp_extract(substr(log, instr(log, 'data = ') + 7), '(?s)^(\{.*\})', 1), '') END AS pj
    FROM lines
),
profiled AS (
    SELECT *,
        CASE WHEN json_valid(pj) AND json_type(pj) = 'OBJECT' THEN pj END AS j
    FROM parsed
),
wide AS (
    SELECT *,
        TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) AS p_user_id,
        json_extract_string(j, '$.name') AS p_name,
        json_extract_string(j, '$.gender') AS p_gender,
        epoch_ms(TRY_CAST(json_extract(j, '$.date_of_birth') AS BIGINT)) AS p_date_of_birth,
        TRY_CAST(json_extract(j, '$.height_cm') AS DOUBLE) AS p_height_cm,
        TRY_CAST(json_extract(j, '$.weight_kg') AS DOUBLE) AS p_weight_kg,
        json_extract_string(j, '$.address') AS p_address,
        json_extract_string(j, '$.email_address') AS p_email_address,
        epoch_ms(TRY_CAST(json_extract(j, '$.account_create_date') AS BIGINT)) AS p_account_created,
        json_extract_string(j, '$.bike_serial') AS p_bike_serial,
        json_extract_string(j, '$.original_source') AS p_original_source
    FROM profiled
),
wide_aged AS (
    SELECT *,
        CAST(2024 - year(p_date_of_birth)
            - CASE WHEN 115 < month(p_date_of_birth) * 100 + day(p_date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS p_age
    FROM wide
),
numbered AS (
    SELECT *,
        min(CASE WHEN is_end THEN starts END) OVER (PARTITION BY source_id ORDER BY seq DESC ROWS UNBOUNDED PRECEDING) AS ride_no
    FROM (
        SELECT *, sum(CASE WHEN is_new_ride THEN 1 ELSE 0 END) OVER (PARTITION BY source_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS starts
        FROM wide_aged
    )
),
bases AS (
    SELECT source_id, max(ride_id) % 4294967296 AS base FROM staged_logs GROUP BY source_id
),
ride_lines AS (
    SELECT n.source_id * 4294967296 + coalesce(b.base, 0) + n.ride_no AS ride_id, n.*
    FROM numbered n LEFT JOIN bases b ON n.source_id = b.source_id
    WHERE NOT n.is_end AND n.starts > 0 AND n.ride_no IS NOT NULL
)
