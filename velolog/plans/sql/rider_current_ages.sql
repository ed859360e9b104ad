SELECT user_id, age AS stored_age,
    CAST(2024 - year(date_of_birth) - CASE WHEN 115 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS current_age
FROM users
