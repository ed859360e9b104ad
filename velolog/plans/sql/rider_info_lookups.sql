WITH q AS (SELECT request_id, TRY_CAST(regexp_extract(path, '^/rider/([0-9]+)$', 1) AS BIGINT) AS id
    FROM api_calls WHERE method = 'GET' AND regexp_matches(path, '^/rider/[0-9]+$')),
p AS (SELECT user_id, count(*) AS n, sum(avg_heart_rate_bpm) AS hr FROM rides GROUP BY user_id),
s AS (SELECT u.user_id, u.name, u.gender, u.age, u.height_cm, u.weight_kg, u.address, u.email_address, p.n AS number_of_rides,
    CAST(p.hr // p.n + CASE WHEN (p.hr % p.n) * 2 >= p.n THEN 1 ELSE 0 END AS BIGINT) AS avg_heart_rate_bpm
    FROM users u JOIN p ON u.user_id = p.user_id)
SELECT q.request_id, s.* FROM q JOIN s ON s.user_id = q.id
