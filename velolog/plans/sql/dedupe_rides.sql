SELECT ride_id, user_id, start_time, end_time, total_duration, max_heart_rate_bpm, min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules, copies FROM (
    SELECT ride_id, user_id, any_value(start_time) AS start_time, any_value(end_time) AS end_time,
        any_value(total_duration) AS total_duration, any_value(max_heart_rate_bpm) AS max_heart_rate_bpm,
        any_value(min_heart_rate_bpm) AS min_heart_rate_bpm, any_value(avg_heart_rate_bpm) AS avg_heart_rate_bpm,
        any_value(avg_resistance) AS avg_resistance, any_value(avg_rpm) AS avg_rpm,
        any_value(total_power_kilojoules) AS total_power_kilojoules, count(*) AS copies
    FROM rides GROUP BY ride_id, user_id)
