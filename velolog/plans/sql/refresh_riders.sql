WITH {lines},
latest AS (
    SELECT DISTINCT p_user_id,
        last_value(p_name IGNORE NULLS) OVER w AS n_name,
        last_value(p_gender IGNORE NULLS) OVER w AS n_gender,
        last_value(p_date_of_birth IGNORE NULLS) OVER w AS n_date_of_birth,
        last_value(p_height_cm IGNORE NULLS) OVER w AS n_height_cm,
        last_value(p_weight_kg IGNORE NULLS) OVER w AS n_weight_kg,
        last_value(p_address IGNORE NULLS) OVER w AS n_address,
        last_value(p_email_address IGNORE NULLS) OVER w AS n_email_address,
        last_value(p_account_created IGNORE NULLS) OVER w AS n_account_created,
        last_value(p_bike_serial IGNORE NULLS) OVER w AS n_bike_serial,
        last_value(p_original_source IGNORE NULLS) OVER w AS n_original_source
    FROM wide_aged WHERE is_system AND p_user_id IS NOT NULL AND time IS NOT NULL
    WINDOW w AS (PARTITION BY p_user_id ORDER BY time, source_id, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
refreshed AS (
    SELECT u.user_id, coalesce(n_name, u.name) AS name, coalesce(n_gender, u.gender) AS gender, coalesce(n_date_of_birth, u.date_of_birth) AS date_of_birth,
    coalesce(n_height_cm, u.height_cm) AS height_cm, coalesce(n_weight_kg, u.weight_kg) AS weight_kg, coalesce(n_address, u.address) AS address,
    coalesce(n_email_address, u.email_address) AS email_address, coalesce(n_account_created, u.account_created) AS account_created, coalesce(n_bike_serial, u.bike_serial) AS bike_serial, coalesce(n_original_source, u.original_source) AS original_source
    FROM users u LEFT JOIN latest ON u.user_id = p_user_id
)
SELECT user_id, name, gender, date_of_birth,
    CAST(2024 - year(date_of_birth) - CASE WHEN 115 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
    height_cm, weight_kg, address, email_address, account_created, bike_serial, original_source
FROM refreshed
