WITH days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2023-10-02', DATE '2024-01-17', INTERVAL 1 DAY) t(d)),
rc AS (SELECT d.report_date, count(r.ride_id) AS n FROM days d LEFT JOIN rides r
    ON r.start_time > CAST(d.report_date AS TIMESTAMP) - INTERVAL 24 HOUR AND r.start_time <= CAST(d.report_date AS TIMESTAMP) GROUP BY 1),
uc AS (SELECT report_date, count(*) AS n FROM (SELECT DISTINCT d.report_date, u.user_id, u.name FROM days d JOIN rides r
    ON r.start_time > CAST(d.report_date AS TIMESTAMP) - INTERVAL 24 HOUR AND r.start_time <= CAST(d.report_date AS TIMESTAMP)
    JOIN users u ON r.user_id = u.user_id) GROUP BY 1)
SELECT d.report_date, coalesce(rc.n, 0) AS number_of_rides, coalesce(uc.n, 0) AS number_of_riders
FROM days d LEFT JOIN rc ON d.report_date = rc.report_date LEFT JOIN uc ON d.report_date = uc.report_date
