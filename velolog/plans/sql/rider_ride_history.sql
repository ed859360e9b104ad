SELECT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week_start, count(*) AS number_of_rides,
    round(sum(total_power_kilojoules), 2) AS total_power_kilojoules,
    CAST(round(avg(avg_heart_rate_bpm)) AS BIGINT) AS avg_heart_rate_bpm
FROM rides GROUP BY ALL
