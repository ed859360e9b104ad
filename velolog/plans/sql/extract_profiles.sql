WITH {lines}
SELECT source_id, seq, time, p_user_id AS user_id, p_name AS name, p_gender AS gender,
    p_date_of_birth AS date_of_birth, p_age AS age, p_height_cm AS height_cm, p_weight_kg AS weight_kg,
    p_address AS address, p_email_address AS email_address, p_account_created AS account_created,
    p_bike_serial AS bike_serial, p_original_source AS original_source
FROM wide_aged WHERE is_system
