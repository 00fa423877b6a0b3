SELECT meter_type AS property_type, level::DOUBLE AS level_w, count(*) AS reading_count,
       sum(count(*)) OVER (PARTITION BY meter_type ORDER BY level DESC)
           / sum(count(*)) OVER (PARTITION BY meter_type) AS share_at_or_above
FROM (SELECT *, floor(w * 0.01) * 100 AS level FROM clean JOIN meters USING (device_id))
GROUP BY meter_type, level
