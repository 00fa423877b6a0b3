WITH delivered AS (
    SELECT device_id, "timestamp", kwh, is_anomaly, 'batch' AS origin FROM complete
    UNION ALL
    SELECT device_id, "timestamp", kwh, is_anomaly, 'file' FROM feed_lines WHERE reason IS NULL
),
kept AS (
    SELECT * FROM delivered ANTI JOIN winners USING (device_id, "timestamp")
    UNION ALL
    SELECT device_id, "timestamp", kwh, is_anomaly, 'late' FROM winners
),
origins AS (
    SELECT device_id, count(*) FILTER (origin = 'batch') AS batch_rows,
           count(*) FILTER (origin = 'file') AS streamed_rows,
           count(*) FILTER (origin = 'late') AS late_rows
    FROM kept GROUP BY device_id
),
costs AS (
    SELECT device_id, property_type, round(sum(kwh), 2)::DOUBLE AS total_kwh,
           round(sum(kwh * rate * 0.01), 2)::DOUBLE AS total_cost_gbp,
           round((sum(rate) * 1000000)::BIGINT // count(*) * 0.000001, 2)::DOUBLE
               AS avg_rate_p_per_kwh
    FROM kept
    JOIN {{upsert_devices}} USING (device_id)
    JOIN bands ON start_hour <= hour("timestamp") AND hour("timestamp") < end_hour
    WHERE is_anomaly = 0 GROUP BY ALL
)
SELECT * FROM costs JOIN origins USING (device_id) ORDER BY total_cost_gbp DESC, device_id
