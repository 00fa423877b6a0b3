SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly, hour_of_day,
       (isodow("timestamp") - 1)::INT AS day_of_week, day_type, iso_week, iso_year,
       "date" AS reading_date, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS timestamp_text,
       kwh::DOUBLE AS kwh
FROM complete
