WITH {lines},
p AS (
    SELECT * FROM ride_lines WHERE is_system AND p_user_id IS NOT NULL
        AND p_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY p_user_id ORDER BY time ASC NULLS LAST, source_id, seq) AS rn FROM p
)
SELECT user_id, name, gender, date_of_birth, age, height_cm, weight_kg, address, email_address, account_created, bike_serial, original_source FROM users
UNION ALL
SELECT p_user_id AS user_id, p_name AS name, p_gender AS gender, p_date_of_birth AS date_of_birth, p_age AS age,
    p_height_cm AS height_cm, p_weight_kg AS weight_kg, p_address AS address, p_email_address AS email_address,
    p_account_created AS account_created, p_bike_serial AS bike_serial, p_original_source AS original_source
FROM ranked WHERE rn = 1
