WITH rec AS (SELECT r.ride_id, r.start_time, r.total_duration, u.gender, u.age, r.total_power_kilojoules FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-12 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00'),
s AS (SELECT sum(CAST(round(total_power_kilojoules * 100) AS BIGINT)) AS c, count(*) AS n FROM rec)
SELECT CAST(coalesce(c, 0) AS DOUBLE) / 100 AS total_power_output,
    CASE WHEN n = 0 THEN NULL ELSE CAST(c // n + CASE WHEN (c % n) * 2 > n OR ((c % n) * 2 = n AND (c // n) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS avg_power_output
FROM s
