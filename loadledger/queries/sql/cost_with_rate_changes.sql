SELECT device_id, "month", round(sum(kwh), 2)::DOUBLE AS total_kwh,
       round(sum(kwh * coalesce(price, rate) * 0.01), 2)::DOUBLE AS cost_gbp,
       round(sum(cost), 2)::DOUBLE AS base_cost_gbp
FROM priced
ASOF LEFT JOIN (
    SELECT tier_name, effective_from AS "timestamp",
           arg_max(rate_pence_per_kwh, change_id)::DECIMAL(10, 6) AS price
    FROM tariff_changes GROUP BY ALL
) USING (tier_name, "timestamp")
GROUP BY ALL
