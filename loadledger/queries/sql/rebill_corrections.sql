WITH costs AS (
    SELECT device_id, "month",
           round(sum(kwh * rate * 0.01) FILTER (NOT is_after), 2) AS old_cost,
           round(sum(kwh * rate * 0.01) FILTER (is_after), 2) AS new_cost
    FROM (SELECT *, false AS is_after FROM complete UNION ALL SELECT *, true FROM corrected)
    JOIN bands ON start_hour <= hour_of_day AND hour_of_day < end_hour
    WHERE is_anomaly = 0 GROUP BY ALL
)
SELECT device_id, "month", coalesce(old_cost, 0)::DOUBLE AS cost_before_gbp,
       coalesce(new_cost, 0)::DOUBLE AS cost_after_gbp,
       (coalesce(new_cost, 0) - coalesce(old_cost, 0))::DOUBLE AS adjustment_gbp
FROM (SELECT DISTINCT device_id, "month" FROM winners)
SEMI JOIN devices USING (device_id)
LEFT JOIN costs USING (device_id, "month")
