SELECT device_id, hour_start, count(*) AS sample_count, sum(nw) / (count(*) * 1e9) AS avg_wattage,
       max(wattage) AS max_wattage, avg_wattage / 1000 AS kwh
FROM samples WHERE received_at <= sent_at + INTERVAL 2 HOURS
GROUP BY device_id, hour_start
