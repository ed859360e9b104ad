WITH {lines},
timed AS (
    SELECT *, (epoch_us(time) - epoch_us(min(time) OVER (PARTITION BY ride_id))) // 60000000 AS minute
    FROM ride_lines WHERE time IS NOT NULL
),
minutes AS (
    SELECT ride_id, minute, sum(heart_rate) // count(heart_rate) AS hr, sum(resistance) // count(resistance) AS res,
        sum(rpm) // count(rpm) AS rpm, coalesce(sum(CAST(CAST(power AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)), 0) AS power
    FROM timed WHERE coalesce(heart_rate, resistance, rpm, power) IS NOT NULL GROUP BY ride_id, minute
),
running AS (SELECT *, CAST(sum(power) OVER (PARTITION BY ride_id ORDER BY minute) AS HUGEINT) AS pu FROM minutes)
SELECT ride_id, CAST(minute AS BIGINT) AS minute, CAST(hr AS BIGINT) AS avg_heart_rate_bpm, CAST(res AS BIGINT) AS avg_resistance,
    CAST(rpm AS BIGINT) AS avg_rpm,
    CAST((pu // 1000000000 + CASE WHEN pu % 1000000000 > 500000000
        OR (pu % 1000000000 = 500000000 AND (pu // 1000000000) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 100 AS total_power_kilojoules
FROM running
