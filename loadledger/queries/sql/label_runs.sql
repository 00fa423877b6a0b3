SELECT device_id, "timestamp", wattage, (wattage > 800)::INT AS over_thresh,
       coalesce(lows_so_far, 0)::BIGINT AS run_grp
FROM clean
ASOF LEFT JOIN (
    SELECT device_id, "timestamp",
           sum(count(*)) OVER (PARTITION BY device_id ORDER BY "timestamp") AS lows_so_far
    FROM clean WHERE wattage <= 800 GROUP BY device_id, "timestamp"
) USING (device_id, "timestamp")
