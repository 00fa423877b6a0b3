SELECT "timestamp", device_id, voltage, coalesce(measured, computed) AS "current", wattage,
       is_anomaly, measured IS NULL AND computed IS NOT NULL AS derived
FROM (
    SELECT *, if(isfinite("current"), "current", NULL) AS measured,
           (try_cast(wattage::VARCHAR AS DECIMAL(24, 9)) * 1000000000)::HUGEINT AS nw,
           (try_cast(voltage::VARCHAR AS DECIMAL(24, 9)) * 1000000000)::HUGEINT AS nv,
           round((nw * 100000 // nullif(nv, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE AS computed
    FROM readings
)
