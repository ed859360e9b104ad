SELECT source_id, seq, max(log) AS log, min(received_at) AS received_at, count(*) AS landings
FROM bike_logs GROUP BY source_id, seq
