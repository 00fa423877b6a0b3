-- Bisection: "low" always meets the target and "high" never does.
WITH RECURSIVE search(reduction_pct, peak_w, low, high) AS (
    SELECT unnest([5, 10, 20]), max(fleet_w), 0::BIGINT,
           (SELECT ceil(max(load_w))::BIGINT FROM loads)
    FROM fleet HAVING max(fleet_w) > 0
    UNION ALL
    SELECT reduction_pct, peak_w, if(meets, middle, low), if(meets, high, middle)
    FROM (
        SELECT reduction_pct, peak_w, low, high, middle,
               round(max(total) * 100 - peak_w * (100 - reduction_pct), 6) <= 0 AS meets
        FROM (
            SELECT search.*, (low + high) // 2 AS middle, hour_start,
                   fsum(least(load_w, (low + high) // 2)) AS total
            FROM search JOIN loads ON high - low > 1 GROUP BY ALL
        )
        GROUP BY reduction_pct, peak_w, low, high, middle
    )
)
SELECT reduction_pct, low AS cap_w, peak_w,
       (SELECT max(total)
        FROM (SELECT fsum(least(load_w, low)) AS total FROM loads GROUP BY hour_start))
           AS capped_peak_w,
       (SELECT count(DISTINCT device_id) FROM loads WHERE load_w > low) AS meters_affected
FROM search WHERE high - low = 1
