SELECT device_id, count(*) AS reading_count, count_if(is_off)::BIGINT AS mismatch_count,
       mismatch_count / reading_count AS mismatch_share,
       min("timestamp") FILTER (is_off) AS first_mismatch,
       max("timestamp") FILTER (is_off) AS last_mismatch
FROM (
    SELECT *, abs(voltage::DECIMAL(19, 6) * "current"::DECIMAL(19, 6) - w) AS gap,
           gap > 1 AND gap > 0.05 * abs(w) AS is_off
    FROM complete
)
GROUP BY device_id HAVING mismatch_count > 0
