SELECT device_id, min("timestamp") AS window_start, max("timestamp") AS window_end,
       count(DISTINCT hour_start) AS hours, max(wattage) AS max_wattage
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY "timestamp") AS episode
    FROM (
        SELECT *, "timestamp" - INTERVAL 1 HOUR
                  > lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS opens
        FROM clean WHERE wattage > 800
    )
)
GROUP BY device_id, episode HAVING hours >= 3
