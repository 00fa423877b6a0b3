SELECT date_trunc('second', "timestamp")::TIMESTAMP AS "timestamp",
       nullif(device_id, '') AS device_id, voltage, "current", wattage, is_anomaly
FROM both_feeds
