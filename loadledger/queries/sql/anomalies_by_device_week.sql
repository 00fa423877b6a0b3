SELECT device_id, iso_week, sum(is_anomaly)::BIGINT AS anomaly_count
FROM complete GROUP BY ALL ORDER BY iso_week, device_id
