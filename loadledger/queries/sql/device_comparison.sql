SELECT device_id, property_type, round(sum(kwh), 1)::DOUBLE AS total_kwh,
       round(sum(cost), 2)::DOUBLE AS total_cost_gbp,
       device_id || chr(10) || '(' || coalesce(property_type, 'None') || ')' AS label
FROM priced GROUP BY ALL ORDER BY total_kwh DESC, device_id
