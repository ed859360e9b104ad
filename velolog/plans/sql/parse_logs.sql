WITH {lines}
SELECT source_id, seq, log, is_new_ride, is_info, is_system, time, duration_secs, heart_rate, resistance, rpm, power,
    CASE WHEN is_system THEN p_user_id END AS user_id, CASE WHEN is_system THEN p_name END AS name,
    CASE WHEN is_system THEN p_gender END AS gender, CASE WHEN is_system THEN p_date_of_birth END AS date_of_birth,
    CASE WHEN is_system THEN p_age END AS age, CASE WHEN is_system THEN p_height_cm END AS height_cm,
    CASE WHEN is_system THEN p_weight_kg END AS weight_kg, CASE WHEN is_system THEN p_address END AS address,
    CASE WHEN is_system THEN p_email_address END AS email_address,
    CASE WHEN is_system THEN p_account_created END AS account_created,
    CASE WHEN is_system THEN p_bike_serial END AS bike_serial,
    CASE WHEN is_system THEN p_original_source END AS original_source
FROM wide_aged
