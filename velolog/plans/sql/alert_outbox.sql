WITH {lines},
valid AS (
    SELECT source_id, seq, p_user_id AS user_id, p_name AS name, p_email_address AS email_address, p_age AS age
    FROM wide_aged WHERE contains(log, ' [SYSTEM] data') AND p_date_of_birth IS NOT NULL
),
readings AS (SELECT source_id, seq, heart_rate FROM wide_aged WHERE heart_rate IS NOT NULL),
screened AS (
    SELECT r.source_id, r.seq, v.user_id, v.name, v.email_address, v.age, r.heart_rate,
        40 AS lower_bound, CAST(220 - v.age AS INTEGER) AS upper_bound,
        r.heart_rate > 220 - v.age OR r.heart_rate < 40 AS is_abnormal
    FROM readings r ASOF JOIN valid v ON r.source_id = v.source_id AND r.seq >= v.seq
)
SELECT source_id, seq, email_address AS recipient, name, heart_rate, lower_bound, upper_bound,
    'Important Message: Heart rate alert' AS subject,
    printf('Dear %s, your heart rate reached %d bpm, outside your healthy range of %d to %d bpm. '
        || 'Please slow down, rest and seek medical advice if you feel unwell.',
        coalesce(name, 'rider'), heart_rate, lower_bound, upper_bound) AS body
FROM screened WHERE is_abnormal
