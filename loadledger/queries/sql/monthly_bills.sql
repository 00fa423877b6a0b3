SELECT device_id, "month", tier_name, round(sum(kwh), 3)::DOUBLE AS kwh,
       round(sum(cost), 2)::DOUBLE AS cost_gbp,
       round(sum(sum(cost)) OVER (PARTITION BY device_id, "month"), 2)::DOUBLE AS bill_total_gbp
FROM priced GROUP BY device_id, "month", tier_name
