SELECT ride_id, log, source_id, seq, count(*) AS copies FROM staged_logs GROUP BY ride_id, log, source_id, seq
