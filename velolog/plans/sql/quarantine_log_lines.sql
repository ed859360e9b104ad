WITH {lines},
k AS (
    SELECT *, CASE WHEN contains(log, 'new ride') THEN 'start'
         WHEN contains(log, 'beginning of main') THEN 'end'
         WHEN contains(log, ' [SYSTEM] data') THEN 'profile'
         WHEN contains(log, '[INFO]: Ride') THEN 'ride'
         WHEN contains(log, '[INFO]: Telemetry') THEN 'telemetry'
         ELSE 'other' END AS kind
    FROM wide_aged
),
r AS (
    SELECT source_id, seq, log, CASE
        WHEN kind IN ('profile', 'ride', 'telemetry') AND time IS NULL THEN 'no_time'
        WHEN kind = 'profile' AND p_user_id IS NULL THEN 'bad_profile'
        WHEN kind = 'ride' AND NOT (regexp_matches(log, 'duration = [0-9]') AND regexp_matches(log, 'resistance = [0-9]')) THEN 'bad_reading'
        WHEN kind = 'telemetry' AND NOT (regexp_matches(log, 'hrt = [0-9]') AND regexp_matches(log, 'rpm = [0-9]')) THEN 'bad_reading'
        WHEN kind = 'other' AND NOT contains(log, '[WARN]') AND NOT contains(log, '[DEBUG]') THEN 'unknown'
        END AS reason
    FROM k
)
SELECT * FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT DISTINCT source_id, seq, CAST(NULL AS VARCHAR) AS log, 'null_log' AS reason
FROM bike_logs WHERE log IS NULL
