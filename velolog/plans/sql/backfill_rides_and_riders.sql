WITH {lines},
rl AS (SELECT * FROM ride_lines),
measures AS (
    SELECT ride_id, any_value(source_id) AS source_id,
        min(time) AS t0, max(time) AS t1, max(duration_secs) AS dur,
        max(heart_rate) AS hr_max, min(heart_rate) AS hr_min,
        CAST(sum(heart_rate) // count(heart_rate) AS BIGINT) AS hr_avg,
        CAST(sum(resistance) // count(resistance) AS BIGINT) AS res_avg,
        CAST(sum(rpm) // count(rpm) AS BIGINT) AS rpm_avg,
        CAST(coalesce(sum(CAST(CAST(power AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)), 0) AS HUGEINT) AS pu,
        count(*) AS line_count, count(p_user_id) AS n_riders, count(heart_rate) AS n_hr,
        count(duration_secs) AS n_dur, count(resistance) AS n_res, count(rpm) AS n_rpm, count(time) AS n_time
    FROM rl GROUP BY ride_id
),
finished AS (
    SELECT *,
        make_timestamp(CAST((epoch_us(t0) // 1000000 + CASE WHEN epoch_us(t0) % 1000000 > 500000
            OR (epoch_us(t0) % 1000000 = 500000 AND (epoch_us(t0) // 1000000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000 AS BIGINT)) AS ride_start_time,
        make_timestamp(CAST((epoch_us(t1) // 1000000 + CASE WHEN epoch_us(t1) % 1000000 > 500000
            OR (epoch_us(t1) % 1000000 = 500000 AND (epoch_us(t1) // 1000000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000 AS BIGINT)) AS ride_end_time,
        CASE WHEN dur IS NULL THEN NULL ELSE
            CASE WHEN dur >= 172800 THEN CAST(dur // 86400 AS VARCHAR) || ' days, '
                 WHEN dur >= 86400 THEN '1 day, ' ELSE '' END
            || CAST((dur % 86400) // 3600 AS VARCHAR) || ':' || lpad(CAST((dur % 3600) // 60 AS VARCHAR), 2, '0')
            || ':' || lpad(CAST(dur % 60 AS VARCHAR), 2, '0') END AS total_duration,
        CAST((pu // 1000000000 + CASE WHEN pu % 1000000000 > 500000000
            OR (pu % 1000000000 = 500000000 AND (pu // 1000000000) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100 AS kj
    FROM measures
),
fresh AS (
SELECT DISTINCT f.ride_id, u.p_user_id AS user_id, ride_start_time AS start_time, ride_end_time AS end_time, total_duration,
    hr_max AS max_heart_rate_bpm, hr_min AS min_heart_rate_bpm, hr_avg AS avg_heart_rate_bpm,
    res_avg AS avg_resistance, rpm_avg AS avg_rpm, kj AS total_power_kilojoules
FROM finished f JOIN (SELECT ride_id, p_user_id FROM ride_lines WHERE is_system AND p_user_id IS NOT NULL) u ON f.ride_id = u.ride_id
WHERE t0 IS NOT NULL AND t1 IS NOT NULL AND dur IS NOT NULL AND hr_max IS NOT NULL AND res_avg IS NOT NULL AND rpm_avg IS NOT NULL
)
SELECT ride_id, user_id, start_time, end_time, total_duration, max_heart_rate_bpm, min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules FROM fresh WHERE ride_id NOT IN (SELECT ride_id FROM rides)
