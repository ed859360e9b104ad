WITH {lines}
SELECT source_id, count(*) AS dropped_lines, max(seq) AS last_seq FROM numbered WHERE starts = 0 GROUP BY source_id
