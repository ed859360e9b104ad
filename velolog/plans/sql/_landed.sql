landings AS (SELECT source_id, seq, min(received_at) AS landed FROM bike_logs WHERE log IS NOT NULL GROUP BY source_id, seq),
profiles AS (
    SELECT source_id, seq, landed,
        {'user_id': p_user_id, 'name': p_name, 'email_address': p_email_address, 'age': p_age} AS rider
    FROM wide_aged JOIN landings USING (source_id, seq)
    WHERE contains(log, ' [SYSTEM] data') AND p_date_of_birth IS NOT NULL
),
tried AS (
    SELECT r.source_id, r.seq, any_value(r.time) AS time, any_value(r.heart_rate) AS heart_rate, any_value(l.landed) AS landed,
        arg_max(p.rider, p.seq) AS new,
        arg_max(p.rider, p.seq) FILTER (WHERE p.landed <= l.landed) AS in_time,
        arg_min(p.rider, {'landed': p.landed, 'seq': p.seq}) AS earliest,
        min(p.landed) AS first_landed
    FROM wide_aged r JOIN landings l USING (source_id, seq) JOIN profiles p ON p.source_id = r.source_id AND p.seq <= r.seq
    WHERE r.heart_rate IS NOT NULL GROUP BY r.source_id, r.seq
),
landed_screening AS (
    SELECT *, heart_rate > 220 - old.age OR heart_rate < 40 AS old_alert, heart_rate > 220 - new.age OR heart_rate < 40 AS new_alert
    FROM (
        SELECT *, coalesce(in_time, earliest) AS old, CASE WHEN in_time IS NULL THEN first_landed ELSE landed END AS screened_at
        FROM tried
    )
)
