WITH d AS (SELECT DISTINCT ride_id, log, source_id, seq FROM staged_logs
    WHERE ride_id NOT IN (SELECT ride_id FROM rides))
SELECT ride_id, min(source_id) AS source_id, count(*) AS line_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM d GROUP BY ride_id
