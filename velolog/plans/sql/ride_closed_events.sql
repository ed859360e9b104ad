WITH {lines}
SELECT ride_id, any_value(source_id) AS source_id, count(*) AS line_count FROM ride_lines GROUP BY ride_id
