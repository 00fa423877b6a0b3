SELECT device_id, "month", round(sum(kwh), 2)::DOUBLE AS total_kwh,
       round(sum(cost), 2)::DOUBLE AS total_cost_gbp, max("timestamp") AS last_reading
FROM priced GROUP BY ALL
