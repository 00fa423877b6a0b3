SELECT count(*) AS row_count, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, coalesce(sum(is_anomaly), 0)::BIGINT AS anomaly_count,
       round(anomaly_count * 100000 // nullif(row_count, 0) * 0.001, 2)::DOUBLE AS anomaly_pct,
       round(((sum(w) * 1000000000)::HUGEINT // count(w))::DECIMAL(24, 0) * 0.000000001, 1)::DOUBLE
           AS avg_wattage_w,
       round(max(w), 1)::DOUBLE AS peak_wattage_w
FROM (SELECT *, try_cast(wattage::VARCHAR AS DECIMAL(24, 9)) AS w FROM readings)
