WITH w AS (SELECT r.* FROM rides r WHERE r.start_time > TIMESTAMP '2024-01-14 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00'),
j AS (SELECT w.*, u.name, u.gender, u.age FROM w JOIN users u ON w.user_id = u.user_id),
bands(band_no, age_band) AS (VALUES (1, 'Kids (< 18)'), (2, 'Young Adults (18-25)'), (3, 'Adults (25-40)'), (4, 'Middle Age (40-65)'), (5, 'Seniors (65+)')),
band_counts AS (SELECT CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 18 THEN 1 WHEN age <= 26 THEN 2 WHEN age <= 39 THEN 3 WHEN age <= 65 THEN 4 ELSE 5 END AS band_no, count(*) AS n FROM (SELECT DISTINCT user_id, age FROM j) GROUP BY 1),
avgs AS (SELECT user_id, sum(avg_heart_rate_bpm) AS hr, sum(CAST(round(total_power_kilojoules * 100) AS BIGINT)) AS c, count(*) AS n FROM j GROUP BY user_id)
SELECT 'headline' AS section, 'all' AS key, 'number_of_rides' AS metric, CAST(count(*) AS DOUBLE) AS value FROM w
UNION ALL
SELECT 'headline', 'all', 'number_of_riders', CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT user_id, name FROM j)
UNION ALL
SELECT 'gender', gender, 'number_of_riders', CAST(count(*) AS DOUBLE) FROM (SELECT DISTINCT user_id, name, gender, age FROM j) GROUP BY gender
UNION ALL
SELECT 'age_band', b.age_band, 'number_of_riders', CAST(coalesce(c.n, 0) AS DOUBLE) FROM bands b LEFT JOIN band_counts c ON b.band_no = c.band_no
UNION ALL
SELECT 'rider', CAST(user_id AS VARCHAR), 'average_heart_rate_bpm', CAST(hr // n + CASE WHEN (hr % n) * 2 >= n THEN 1 ELSE 0 END AS DOUBLE) FROM avgs
UNION ALL
SELECT 'rider', CAST(user_id AS VARCHAR), 'average_power_kj', CAST(c // (n * 100) + CASE WHEN (c % (n * 100)) * 2 > n * 100
    OR ((c % (n * 100)) * 2 = n * 100 AND (c // (n * 100)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) FROM avgs
