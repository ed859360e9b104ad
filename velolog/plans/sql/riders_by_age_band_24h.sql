WITH j AS (SELECT r.*, u.name, u.gender, u.age FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-14 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00'), bands(band_no, age_band) AS (VALUES (1, 'Kids (< 18)'), (2, 'Young Adults (18-25)'), (3, 'Adults (25-40)'), (4, 'Middle Age (40-65)'), (5, 'Seniors (65+)')),
c AS (SELECT CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 18 THEN 1 WHEN age <= 26 THEN 2 WHEN age <= 39 THEN 3 WHEN age <= 65 THEN 4 ELSE 5 END AS band_no, count(*) AS n FROM (SELECT DISTINCT user_id, age FROM j) GROUP BY 1)
SELECT b.age_band, b.band_no, coalesce(c.n, 0) AS number_of_riders FROM bands b LEFT JOIN c ON b.band_no = c.band_no
ORDER BY number_of_riders DESC, band_no
