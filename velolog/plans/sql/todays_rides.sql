SELECT ride_id, user_id, start_time, end_time, total_duration, max_heart_rate_bpm, min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules FROM rides WHERE CAST(start_time AS DATE) = DATE '2024-01-15' ORDER BY ride_id
