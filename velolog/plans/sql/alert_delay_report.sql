WITH {lines}, {landed_screening}
SELECT source_id, CAST(time AS DATE) AS alert_date, count(*) AS alerts,
    count(*) FILTER (WHERE epoch_us(screened_at) - epoch_us(time) <= 15000000) AS on_time,
    max(epoch_us(screened_at) - epoch_us(time)) / 1000000 AS longest_delay_seconds
FROM landed_screening WHERE old_alert GROUP BY source_id, alert_date
