SELECT source_id, max(ride_id) AS last_ride_id, max(ride_id) % 4294967296 AS last_ride_no
FROM staged_logs GROUP BY source_id
