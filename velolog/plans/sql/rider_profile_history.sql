WITH {lines},
profiles AS (
    SELECT source_id, seq, time, p_user_id AS user_id, {'name': p_name, 'gender': p_gender, 'date_of_birth': p_date_of_birth,
        'height_cm': p_height_cm, 'weight_kg': p_weight_kg, 'address': p_address, 'email_address': p_email_address} AS v
    FROM wide_aged WHERE is_system AND p_user_id IS NOT NULL AND time IS NOT NULL
),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
    FROM profiles WINDOW w AS (PARTITION BY user_id ORDER BY time, source_id, seq)
),
counted AS (
    SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY time, source_id, seq ROWS UNBOUNDED PRECEDING) AS version
    FROM flagged
),
versions AS (
    SELECT user_id, CAST(version AS BIGINT) AS version, min(time) AS valid_from, any_value(v) AS v, count(*) AS profiles
    FROM counted GROUP BY user_id, version
)
SELECT user_id, version, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    v.name, v.gender, v.date_of_birth, v.height_cm, v.weight_kg, v.address, v.email_address, profiles
FROM versions
