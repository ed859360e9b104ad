WITH j AS (SELECT r.*, u.name, u.gender, u.age FROM rides r JOIN users u ON r.user_id = u.user_id WHERE r.start_time > TIMESTAMP '2024-01-14 00:00:00' AND r.start_time <= TIMESTAMP '2024-01-15 00:00:00')
SELECT gender, count(*) AS number_of_riders FROM (SELECT DISTINCT user_id, name, gender, age FROM j) GROUP BY gender
