SELECT device_id, hour_start + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_start, next_hour) - 1 AS missing_hours
FROM (
    SELECT device_id, hour_start,
           lead(hour_start) OVER (PARTITION BY device_id ORDER BY hour_start) AS next_hour
    FROM complete
)
WHERE missing_hours > 0
