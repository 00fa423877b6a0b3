SELECT "month", meter_type AS property_type,
       (row_number() OVER (PARTITION BY "month", meter_type ORDER BY total DESC, device_id))::INT
           AS "position",
       device_id, total::DOUBLE AS total_kwh
FROM (
    SELECT "month", meter_type, device_id, round(sum(kwh), 2) AS total
    FROM clean JOIN meters USING (device_id) GROUP BY ALL
)
QUALIFY "position" <= 10
