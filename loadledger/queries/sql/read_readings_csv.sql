SELECT file_id, "timestamp", device_id, voltage, "current", wattage, is_anomaly
FROM feed_lines WHERE reason IS NULL
