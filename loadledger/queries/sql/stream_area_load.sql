SELECT area, window_start, count(*) AS sample_count, sum(nw) / (count(*) * 1e9) AS avg_wattage,
       max(wattage) AS max_wattage
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM samples JOIN meters USING (device_id) WHERE area IS NOT NULL
)
GROUP BY ALL
