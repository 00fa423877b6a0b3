WITH removed AS (
    SELECT device_id FROM device_updates
    GROUP BY device_id HAVING arg_max(op, (changed_at, update_id)) = 'remove'
),
kept AS (
    SELECT *, CASE WHEN device_id IN (FROM removed) THEN 'anonymous'
                   WHEN "date" < DATE '2021-01-15' THEN 'daily'
                   ELSE 'hourly' END AS kept_as
    FROM complete
)
SELECT "date", if(kept_as = 'anonymous', NULL, device_id) AS device_id, kept_as,
       count(*) AS reading_count, count(*) FILTER (is_anomaly = 1) AS anomaly_count,
       coalesce(sum(kwh) FILTER (is_anomaly = 0), 0)::DOUBLE AS clean_kwh
FROM kept GROUP BY 1, 2, 3
