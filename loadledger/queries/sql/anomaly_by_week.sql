SELECT iso_week AS week_number, count(*) AS total_readings,
       count_if(is_anomaly = 1)::BIGINT AS anomaly_count,
       round(anomaly_count * 100000 // total_readings * 0.001, 2)::DOUBLE AS anomaly_pct
FROM complete GROUP BY week_number ORDER BY week_number
