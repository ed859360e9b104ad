WITH {lines},
p AS (SELECT DISTINCT ride_id, source_id, p_user_id FROM ride_lines WHERE is_system AND p_user_id IS NOT NULL)
SELECT ride_id, any_value(source_id) AS source_id, count(*) AS riders, list_sort(list(p_user_id)) AS user_ids
FROM p GROUP BY ride_id HAVING count(*) >= 2
