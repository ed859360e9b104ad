WITH j AS (SELECT r.*, u.name, u.gender, u.age FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-14 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00'),
s AS (SELECT user_id, sum(avg_heart_rate_bpm) AS hr, sum(CAST(round(total_power_kilojoules * 100) AS BIGINT)) AS c, count(*) AS n FROM j GROUP BY user_id)
SELECT user_id, CAST(hr // n + CASE WHEN (hr % n) * 2 >= n THEN 1 ELSE 0 END AS BIGINT) AS average_heart_rate_bpm,
    CAST(c // (n * 100) + CASE WHEN (c % (n * 100)) * 2 > n * 100
        OR ((c % (n * 100)) * 2 = n * 100 AND (c // (n * 100)) % 2 = 1) THEN 1 ELSE 0 END AS BIGINT) AS average_power_kj
FROM s
