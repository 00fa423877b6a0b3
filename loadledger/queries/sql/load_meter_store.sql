SELECT 'readings' AS table_name, count(*) AS row_count FROM feed_lines
WHERE file_id NOT IN (SELECT file_id FROM feed_lines WHERE reason IS NOT NULL)
UNION ALL SELECT 'tariff_rates', count(*) FROM tariff_rates
UNION ALL SELECT 'devices', count(*) FROM devices
