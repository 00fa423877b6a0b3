SELECT property_type, iso_year, iso_week, n AS total_readings, k AS anomaly_count,
       100 * k / n AS anomaly_pct, 100 * sum(k) OVER recent / sum(n) OVER recent AS trailing_pct
FROM (
    SELECT coalesce(meter_type, 'unknown') AS property_type, iso_year, iso_week,
           date_trunc('week', "timestamp") AS monday,
           count(*) AS n, count_if(is_anomaly = 1)::BIGINT AS k
    FROM complete LEFT JOIN meters USING (device_id) GROUP BY ALL
)
WINDOW recent AS (PARTITION BY property_type ORDER BY monday RANGE INTERVAL 21 DAYS PRECEDING)
