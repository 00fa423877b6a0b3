SELECT "date", device_id, sum(kwh)::DOUBLE AS daily_kwh,
       (sum(sum(kwh)) OVER (PARTITION BY device_id ORDER BY "date"))::DOUBLE AS cum_kwh
FROM clean GROUP BY "date", device_id
