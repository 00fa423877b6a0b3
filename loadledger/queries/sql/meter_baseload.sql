SELECT device_id, count(*) AS reading_count,
       round(quantile_cont(nw::DOUBLE, 0.10)) / 1e9 AS baseload_w,
       median(nw::DOUBLE) / 1e9 AS median_w,
       round(quantile_cont(nw::DOUBLE, 0.95)) / 1e9 AS p95_w
FROM clean GROUP BY device_id
