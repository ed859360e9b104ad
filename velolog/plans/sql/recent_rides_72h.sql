WITH rec AS (SELECT r.ride_id, r.start_time, r.total_duration, u.gender, u.age, r.total_power_kilojoules FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-12 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00')
SELECT * FROM rec ORDER BY ride_id
