SELECT device_id, property_type, round(sum(kwh), 2)::DOUBLE AS total_kwh,
       round(sum(cost), 2)::DOUBLE AS total_cost_gbp,
       round((sum(rate) * 1000000)::BIGINT // count(*) * 0.000001, 2)::DOUBLE AS avg_rate_p_per_kwh
FROM priced GROUP BY ALL ORDER BY total_cost_gbp DESC, device_id
