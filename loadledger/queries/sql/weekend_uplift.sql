SELECT meter_type AS property_type, count(*) AS meters,
       count_if(weekend > weekday)::BIGINT AS meters_up,
       avg(weekend / weekday) AS mean_ratio, median(weekend / weekday) AS median_ratio
FROM (
    SELECT device_id, meter_type, avg(nw) FILTER (day_type = 'Weekend') AS weekend,
           avg(nw) FILTER (day_type = 'Weekday') AS weekday
    FROM clean JOIN meters USING (device_id) GROUP BY ALL
)
WHERE weekend IS NOT NULL AND weekday > 0
GROUP BY meter_type
