SELECT "timestamp", device_id, wattage, usual / 1e9 AS usual_w,
       CASE WHEN nw > usual THEN 'spike' WHEN nw < usual THEN 'dropout' ELSE 'unknown' END AS kind
FROM complete
LEFT JOIN (
    SELECT device_id, hour_of_day, day_type, median(nw::DOUBLE) AS usual FROM clean GROUP BY ALL
) USING (device_id, hour_of_day, day_type)
WHERE is_anomaly = 1
