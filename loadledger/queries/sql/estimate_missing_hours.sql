SELECT device_id, hour_start, load_w AS wattage, false AS estimated FROM loads
UNION ALL
SELECT device_id, hour_start + to_hours(step), load_w + (next_w - load_w) * step / distance, true
FROM (
    SELECT *, lead(load_w) OVER in_order AS next_w,
           date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS distance
    FROM loads WINDOW in_order AS (PARTITION BY device_id ORDER BY hour_start)
)
JOIN range(1, 7) AS steps(step) ON step < distance AND distance <= 7
