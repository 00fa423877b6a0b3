WITH sizes AS (
    SELECT 'readings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM readings
    UNION ALL BY NAME
    SELECT 'late_readings' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (delivery_id, delivered_at)))
    FROM late_readings
    UNION ALL BY NAME
    SELECT 'tariff_rates' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM tariff_rates
),
floats AS (
    SELECT if(is_late, 'late_readings', 'readings') AS table_name, column_name, number
    FROM both_feeds UNPIVOT (number FOR column_name IN (voltage, "current", wattage))
    UNION ALL
    SELECT 'tariff_rates', 'rate_pence_per_kwh', rate_pence_per_kwh FROM tariff_rates
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       count(number) FILTER (NOT isfinite(number)) AS non_finite_count,
       null_count + non_finite_count = 0 AS passed
FROM (
    UNPIVOT sizes ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
LEFT JOIN floats USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, filled
