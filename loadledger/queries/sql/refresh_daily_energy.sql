SELECT device_id, "date", total::DOUBLE AS daily_kwh,
       (sum(total) OVER (PARTITION BY device_id ORDER BY "date"))::DOUBLE AS cum_kwh,
       has_late_row AS corrected
FROM (
    SELECT device_id, "date", sum(kwh) FILTER (is_anomaly = 0) AS total,
           bool_or(is_late) AS has_late_row
    FROM corrected GROUP BY ALL
)
WHERE total IS NOT NULL
