WITH {lines},
valid AS (
    SELECT source_id, seq, p_user_id AS user_id, p_name AS name, p_email_address AS email_address, p_age AS age
    FROM wide_aged WHERE contains(log, ' [SYSTEM] data') AND p_date_of_birth IS NOT NULL
),
readings AS (SELECT source_id, seq, time, starts, heart_rate FROM numbered WHERE heart_rate IS NOT NULL),
screened AS (
    SELECT r.*, v.user_id, v.name, v.email_address, r.heart_rate > 220 - v.age OR r.heart_rate < 40 AS abnormal
    FROM readings r ASOF JOIN valid v ON r.source_id = v.source_id AND r.seq >= v.seq
),
flagged AS (
    SELECT *, lag(abnormal) OVER w IS DISTINCT FROM abnormal OR lag(user_id) OVER w IS DISTINCT FROM user_id
        OR lag(starts) OVER w IS DISTINCT FROM starts AS begins
    FROM screened WINDOW w AS (PARTITION BY source_id ORDER BY seq)
),
counted AS (
    SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY source_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
)
SELECT source_id, min(seq) AS first_seq, max(seq) AS last_seq, any_value(user_id) AS user_id,
    min({'seq': seq, 'v': name}).v AS name, min({'seq': seq, 'v': email_address}).v AS recipient,
    min(time) AS started_at, max(time) AS ended_at, count(*) AS readings, min(heart_rate) AS lowest, max(heart_rate) AS highest
FROM counted WHERE abnormal GROUP BY source_id, run
