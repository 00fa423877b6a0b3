SELECT device_id, kind, min(hour_start) AS episode_start, max(hour_start) AS episode_end,
       count(DISTINCT hour_start) AS hours, min(voltage) AS min_voltage, max(voltage) AS max_voltage
FROM (
    SELECT *, CASE WHEN voltage <= 0 THEN 'outage' WHEN voltage < 207 THEN 'sag'
                   WHEN voltage > 253 THEN 'swell' END AS kind,
           hour_start
               - to_hours(dense_rank() OVER (PARTITION BY device_id, kind ORDER BY hour_start))
               AS episode
    FROM complete
)
WHERE kind IS NOT NULL
GROUP BY device_id, kind, episode
