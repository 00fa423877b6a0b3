SELECT * EXCLUDE (mean_nw),
       if(sum(mean_nw) OVER whole_day > 0,
          avg_wattage / (sum(mean_nw) OVER whole_day / 1e9), NULL) AS day_share
FROM (
    SELECT device_id, day_type, hour_of_day, count(*) AS reading_count,
           sum(nw) / (count(*) * 1e9) AS avg_wattage, sum(nw) / count(*) AS mean_nw
    FROM clean GROUP BY ALL
)
WINDOW whole_day AS (PARTITION BY device_id, day_type)
