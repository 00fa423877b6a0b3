SELECT "month", meter_type AS property_type, tier_name, count(DISTINCT device_id) AS meters,
       sum(kwh)::DOUBLE AS total_kwh, sum(cost)::DOUBLE AS cost_gbp
FROM priced GROUP BY CUBE ("month", meter_type, tier_name) HAVING count(*) > 0
