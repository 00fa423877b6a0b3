SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly FROM clean
