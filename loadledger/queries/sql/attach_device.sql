SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly, property_type, occupants
FROM complete JOIN devices USING (device_id)
