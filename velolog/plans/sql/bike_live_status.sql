WITH {lines},
vals AS (
    SELECT source_id, seq,
        CASE WHEN contains(log, '[INFO]: Ride') THEN duration_secs END AS d,
        CASE WHEN contains(log, '[INFO]: Telemetry') THEN raw_heart_rate END AS h,
        CASE WHEN contains(log, ' [SYSTEM] data') AND p_name IS NOT NULL THEN {'name': p_name, 'gender': p_gender, 'age': p_age} END AS p
    FROM wide_aged
),
hist AS (
    SELECT source_id, seq,
        last_value(d IGNORE NULLS) OVER w AS duration,
        last_value(h IGNORE NULLS) OVER w AS heart_rate,
        last_value(p IGNORE NULLS) OVER w AS prof
    FROM vals WINDOW w AS (PARTITION BY source_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
card AS (
    SELECT source_id, seq, duration, heart_rate, prof.name AS name, prof.gender AS gender, prof.age AS age,
        40 AS lower_bound, CAST(220 - coalesce(prof.age, 0) AS INTEGER) AS upper_bound,
        CASE WHEN heart_rate IS NULL THEN NULL
             WHEN heart_rate > 220 - coalesce(prof.age, 0) OR (heart_rate > 0 AND heart_rate < 40) THEN 'danger'
             ELSE 'success' END AS status
    FROM hist
)
SELECT source_id, seq AS last_seq, duration, heart_rate, name, gender, age, lower_bound, upper_bound, status
FROM card QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) = 1
