WITH rec AS (SELECT r.ride_id, r.total_power_kilojoules, u.gender, u.age FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-12 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00'),
bands(band_no, age_band) AS (VALUES (1, 'Kids (< 18)'), (2, 'Young Adults (18-25)'), (3, 'Adults (25-40)'), (4, 'Middle Age (40-65)'), (5, 'Seniors (65+)')),
band_counts AS (SELECT CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 18 THEN 1 WHEN age <= 26 THEN 2 WHEN age <= 39 THEN 3 WHEN age <= 65 THEN 4 ELSE 5 END AS band_no, count(*) AS n FROM rec GROUP BY 1),
s AS (SELECT sum(CAST(round(total_power_kilojoules * 100) AS BIGINT)) AS c, count(*) AS n FROM rec)
SELECT 'gender' AS section, gender AS key, 'ride_count' AS metric, CAST(count(*) AS DOUBLE) AS value FROM rec WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'age_band', b.age_band, 'ride_count', CAST(coalesce(c.n, 0) AS DOUBLE) FROM bands b LEFT JOIN band_counts c ON b.band_no = c.band_no
UNION ALL
SELECT 'power', 'all', 'total_power_output', CAST(coalesce(c, 0) AS DOUBLE) / 100 FROM s
UNION ALL
SELECT 'power', 'all', 'avg_power_output', CASE WHEN n = 0 THEN NULL ELSE CAST(c // n + CASE WHEN (c % n) * 2 > n OR ((c % n) * 2 = n AND (c // n) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END FROM s
