WITH {lines},
held AS (SELECT * FROM numbered WHERE NOT is_end AND starts > 0 AND ride_no IS NULL),
last_line AS (SELECT source_id, arg_max(starts, seq) AS last_starts FROM numbered GROUP BY source_id)
SELECT h.source_id, h.source_id * 4294967296 + coalesce(any_value(b.base), 0) + any_value(l.last_starts) AS open_ride_id,
    count(*) AS held_lines, min(h.seq) AS first_seq, max(h.seq) AS last_seq
FROM held h JOIN last_line l ON h.source_id = l.source_id LEFT JOIN bases b ON h.source_id = b.source_id
GROUP BY h.source_id
