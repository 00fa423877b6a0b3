SELECT device_id, "timestamp"::DATE AS "date", count(*) AS reading_count,
       count_if(is_anomaly = 1)::BIGINT AS anomaly_count, sum(kwh)::DOUBLE AS total_kwh
FROM feed_lines WHERE reason IS NULL GROUP BY ALL
