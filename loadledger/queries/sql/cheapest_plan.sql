WITH sound AS (
    SELECT plan_name FROM tariff_plans JOIN range(24) AS day(h) ON start_hour <= h AND h < end_hour
    GROUP BY plan_name HAVING count(*) = 24 AND count(DISTINCT h) = 24
),
best AS (
    SELECT device_id, plan_name,
           round(sum(kwh * rate_pence_per_kwh::DECIMAL(10, 6) * 0.01), 2) AS cost
    FROM clean
    JOIN tariff_plans ON start_hour <= hour_of_day AND hour_of_day < end_hour
    JOIN sound USING (plan_name)
    GROUP BY device_id, plan_name
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY cost, plan_name) = 1
),
today AS (SELECT device_id, round(sum(cost), 2) AS cost FROM priced GROUP BY ALL)
SELECT device_id, coalesce(today.cost, 0)::DOUBLE AS current_cost_gbp, plan_name AS best_plan,
       best.cost::DOUBLE AS best_cost_gbp,
       (coalesce(today.cost, 0) - best.cost)::DOUBLE AS saving_gbp
FROM devices
SEMI JOIN clean USING (device_id)
LEFT JOIN today USING (device_id)
LEFT JOIN best USING (device_id)
