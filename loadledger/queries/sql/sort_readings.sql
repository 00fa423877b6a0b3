SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly
FROM readings ORDER BY "timestamp" NULLS LAST, device_id NULLS LAST
