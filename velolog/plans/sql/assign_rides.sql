WITH {lines}
SELECT ride_id, log, source_id, seq FROM ride_lines
