WITH {lines},
once AS (
    SELECT ride_id, min(start_time) AS began, max(end_time) AS ended, max(total_power_kilojoules) AS kj
    FROM rides GROUP BY ride_id
),
serials AS (SELECT source_id, arg_max(p_bike_serial, seq) AS bike_serial FROM wide_aged WHERE is_system AND p_bike_serial IS NOT NULL GROUP BY source_id),
riders AS (SELECT ride_id >> 32 AS source_id, count(DISTINCT user_id) AS n FROM rides GROUP BY ALL)
SELECT o.ride_id >> 32 AS source_id, any_value(s.bike_serial) AS bike_serial, count(*) AS number_of_rides,
    any_value(r.n) AS number_of_riders, CAST(sum(epoch(ended) - epoch(began)) AS BIGINT) AS seconds_in_use,
    round(sum(kj), 2) AS total_power_kilojoules, max(ended) AS last_used
FROM once o JOIN riders r ON r.source_id = o.ride_id >> 32 LEFT JOIN serials s ON s.source_id = o.ride_id >> 32
GROUP BY o.ride_id >> 32
