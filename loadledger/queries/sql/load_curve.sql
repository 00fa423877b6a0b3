SELECT hour_of_day, day_type, sum(nw) / (count(*) * 1e9) AS avg_wattage
FROM clean GROUP BY ALL ORDER BY hour_of_day, day_type
