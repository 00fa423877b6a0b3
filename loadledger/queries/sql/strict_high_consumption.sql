SELECT device_id, min(hour_start) AS window_start, max(hour_start) AS window_end,
       count(*) AS consecutive_hours, fsum(nw / n) / (count(*) * 1e9) AS avg_wattage_w,
       max(load_w) AS max_wattage_w
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY device_id ORDER BY hour_start))
              AS run
    FROM loads WHERE nw > n * 800000000000
)
GROUP BY device_id, run HAVING count(*) >= 3
