WITH spans AS (SELECT DISTINCT ride_id, user_id, start_time, end_time FROM rides WHERE end_time > start_time),
-- Most rides are under way at the start of one of them.
at_start AS (
    SELECT a.user_id, a.ride_id, a.start_time, count(*) AS at_once
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND b.start_time <= a.start_time AND b.end_time > a.start_time
    GROUP BY ALL
),
meeting AS (
    SELECT DISTINCT a.user_id, a.ride_id
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.start_time < b.end_time AND b.start_time < a.end_time AND a.ride_id <> b.ride_id
),
most AS (
    SELECT user_id, max(at_once) AS most_at_once, min(start_time) FILTER (WHERE at_once >= 2) AS first_overlap
    FROM at_start GROUP BY user_id
)
SELECT user_id, count(*) AS overlapping_rides, any_value(most_at_once) AS most_at_once, any_value(first_overlap) AS first_overlap
FROM meeting JOIN most USING (user_id) GROUP BY user_id
