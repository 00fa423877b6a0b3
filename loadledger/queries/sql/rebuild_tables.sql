SELECT 'readings' AS table_name, count(*) AS row_count FROM complete
UNION ALL SELECT 'rejected_readings', count(*) - (SELECT count(*) FROM complete) FROM readings
UNION ALL SELECT 'tariff_rates', count(*) FROM tariff_rates
UNION ALL SELECT 'devices', count(*) FROM devices
