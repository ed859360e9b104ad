WITH {lines}, {landed_screening}
SELECT source_id, seq, CASE WHEN old_alert AND new_alert THEN 'changed' WHEN old_alert THEN 'withdrawn' ELSE 'missed' END AS correction,
    heart_rate, old.user_id AS old_user_id, old.email_address AS old_recipient, old.name AS old_name, 220 - old.age AS old_upper_bound,
    new.user_id AS new_user_id, new.email_address AS new_recipient, new.name AS new_name, 220 - new.age AS new_upper_bound
FROM landed_screening WHERE (old_alert OR new_alert) AND old IS DISTINCT FROM new
