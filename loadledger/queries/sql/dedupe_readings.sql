SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly,
       count(*) OVER same_key AS copies,
       count(DISTINCT (voltage, "current", wattage, is_anomaly)) OVER same_key AS variants
FROM complete
WINDOW same_key AS (PARTITION BY device_id, "timestamp")
QUALIFY row_number() OVER (same_key ORDER BY is_anomaly, wattage, voltage, "current") = 1
