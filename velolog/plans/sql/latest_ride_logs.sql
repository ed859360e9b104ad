SELECT DISTINCT s.ride_id, s.log, s.source_id, s.seq FROM staged_logs s
JOIN (SELECT source_id, max(ride_id) AS ride_id FROM staged_logs GROUP BY source_id) m
  ON s.source_id = m.source_id AND s.ride_id = m.ride_id
