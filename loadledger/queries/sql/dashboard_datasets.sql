SELECT 'load_curve' AS dataset, count(*) AS row_count,
       coalesce(fsum(avg_wattage), 0) AS control_total
FROM {{load_curve}}
UNION ALL
SELECT 'anomaly_matrix', count(DISTINCT device_id), coalesce(fsum(is_anomaly), 0) FROM complete
UNION ALL
SELECT 'cumulative_energy', count(*), coalesce(sum(cum_kwh::DECIMAL(24, 6)), 0)::DOUBLE
FROM {{cumulative_energy}}
UNION ALL
SELECT 'device_comparison', count(*), coalesce(sum(total_kwh::DECIMAL(24, 1)), 0)::DOUBLE
FROM {{device_comparison}}
