-- In whole microwatts, x stays if (n x - S)^2 <= 9 (n Q - S^2), for count n, sum S and squares Q.
WITH RECURSIVE passes(device_id, hour_of_day, size, kept) AS (
    SELECT device_id, hour_of_day, count(*), list(nw // 1000) FROM complete GROUP BY ALL
    UNION ALL
    SELECT device_id, hour_of_day, size,
           list_filter(kept, lambda x: (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)) AS inside
    FROM (
        SELECT *, len(kept) AS n, list_sum(kept) AS s,
               list_sum(list_transform(kept, lambda x: x * x)) AS q
        FROM passes
    )
    WHERE len(inside) < n
)
SELECT device_id, hour_of_day, len(kept) AS kept_count, size - kept_count AS dropped_count,
       list_sum(kept) / (kept_count * 1e6) AS mean_w,
       sqrt(kept_count * list_sum(list_transform(kept, lambda x: x * x))
            - list_sum(kept) * list_sum(kept)) / (kept_count * 1e6) AS stddev_w
FROM passes
QUALIFY row_number() OVER (PARTITION BY device_id, hour_of_day ORDER BY len(kept)) = 1
