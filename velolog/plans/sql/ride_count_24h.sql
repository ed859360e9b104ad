SELECT count(*) AS number_of_rides FROM rides WHERE start_time > TIMESTAMP '2024-01-14 00:00:00' AND start_time <= TIMESTAMP '2024-01-15 00:00:00'
