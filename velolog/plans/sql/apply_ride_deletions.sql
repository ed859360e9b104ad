SELECT ride_id, user_id, start_time, end_time, total_duration, max_heart_rate_bpm, min_heart_rate_bpm, avg_heart_rate_bpm, avg_resistance, avg_rpm, total_power_kilojoules FROM rides WHERE ride_id NOT IN (
    SELECT TRY_CAST(regexp_extract(path, '^/ride/([0-9]+)$', 1) AS BIGINT) FROM api_calls
    WHERE method = 'DELETE' AND regexp_matches(path, '^/ride/[0-9]+$')
      AND TRY_CAST(regexp_extract(path, '^/ride/([0-9]+)$', 1) AS BIGINT) IS NOT NULL)
