SELECT "month", outcome, count(*) AS reading_count, coalesce(sum(kwh), 0)::DOUBLE AS total_kwh
FROM (
    SELECT coalesce(strftime("timestamp", '%Y-%m'), 'unknown') AS "month",
           round_even(try_cast(wattage::VARCHAR AS DECIMAL(24, 9)), 3)::DECIMAL(20, 3) * 0.001
               AS kwh,
           CASE WHEN "timestamp" IS NULL OR device_id IS NULL OR is_anomaly IS NULL
                  OR (isfinite(voltage) AND isfinite("current") AND isfinite(wattage)) IS NOT TRUE
                THEN 'incomplete'
                WHEN is_anomaly <> 0 THEN 'anomaly'
                WHEN device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device'
                WHEN NOT EXISTS (
                    FROM bands
                    WHERE start_hour <= hour("timestamp") AND hour("timestamp") < end_hour
                ) THEN 'no_tariff'
                ELSE 'billed' END AS outcome
    FROM readings
)
GROUP BY ALL
