SELECT "date", device_id, sum(kwh)::DOUBLE AS daily_kwh
FROM clean GROUP BY ALL ORDER BY "date", device_id
