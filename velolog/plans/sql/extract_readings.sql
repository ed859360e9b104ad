WITH {lines}
SELECT source_id, seq, time, duration_secs, heart_rate, resistance, rpm, power FROM parsed
