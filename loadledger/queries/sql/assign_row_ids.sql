SELECT row_number() OVER (ORDER BY "timestamp", device_id, voltage, "current", wattage, is_anomaly)
           AS id,
       "timestamp", device_id, voltage, "current", wattage, is_anomaly
FROM complete
