SELECT 'peak_by_hour' AS report, count(*) AS row_count,
       coalesce(fsum(reading_count), 0) AS control_total
FROM {{peak_by_hour}}
UNION ALL
SELECT 'high_consumption', count(*), coalesce(fsum(consecutive_hours), 0) FROM {{high_consumption}}
UNION ALL
SELECT 'anomaly_by_week', count(*), coalesce(fsum(anomaly_count), 0) FROM {{anomaly_by_week}}
UNION ALL
SELECT 'cost_by_device', count(*), coalesce(sum(total_cost_gbp::DECIMAL(24, 2)), 0)::DOUBLE
FROM {{cost_by_device}}
