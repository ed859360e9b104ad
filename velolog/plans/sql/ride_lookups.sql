WITH q AS (SELECT request_id, TRY_CAST(regexp_extract(path, '^/ride/([0-9]+)$', 1) AS BIGINT) AS id
    FROM api_calls WHERE method = 'GET' AND regexp_matches(path, '^/ride/[0-9]+$'))
SELECT q.request_id, r.* FROM q JOIN rides r ON r.ride_id = q.id
