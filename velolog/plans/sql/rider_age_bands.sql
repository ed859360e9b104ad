SELECT user_id, age,
    CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 18 THEN 'Kids (< 18)' WHEN age <= 26 THEN 'Young Adults (18-25)'
         WHEN age <= 39 THEN 'Adults (25-40)' WHEN age <= 65 THEN 'Middle Age (40-65)' ELSE 'Seniors (65+)' END AS age_band,
    CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 18 THEN 1 WHEN age <= 26 THEN 2
         WHEN age <= 39 THEN 3 WHEN age <= 65 THEN 4 ELSE 5 END AS band_no
FROM users
