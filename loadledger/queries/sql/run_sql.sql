SELECT property_type, tier_name, count(DISTINCT device_id) AS meters, count(*) AS reading_count,
       sum(kwh)::DOUBLE AS total_kwh
FROM priced GROUP BY ALL
