SELECT device_id, n AS reading_count, k AS anomaly_count, n * p AS expected_count,
       (k - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score,
       coalesce(z_score > 3, false) AS inspect
FROM (
    SELECT device_id, count(*) AS n, count_if(is_anomaly = 1)::BIGINT AS k,
           sum(k) OVER () / sum(n) OVER () AS p
    FROM complete GROUP BY device_id
)
