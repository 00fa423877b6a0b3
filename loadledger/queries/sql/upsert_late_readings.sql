SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly, delivery_id FROM corrected
