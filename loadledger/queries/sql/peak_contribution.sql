WITH peaks AS (
    SELECT "month", first(hour_start ORDER BY fleet_w DESC, hour_start) AS hour_start,
           max(fleet_w) AS peak_w
    FROM fleet GROUP BY ALL
)
SELECT "month", device_id, hour_start AS peak_at, coalesce(loads.load_w, 0) AS load_w,
       coalesce(loads.load_w, 0) / nullif(peak_w, 0) AS peak_share
FROM (SELECT DISTINCT "month", device_id FROM clean)
JOIN peaks USING ("month")
LEFT JOIN loads USING ("month", device_id, hour_start)
