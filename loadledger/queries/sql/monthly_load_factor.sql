SELECT device_id, "month", count(*) AS hours, fsum(nw / n) / (count(*) * 1e9) AS mean_w,
       max(load_w) AS peak_w, first(hour_start ORDER BY load_w DESC, hour_start) AS peak_at,
       if(peak_w > 0, mean_w / peak_w, NULL) AS load_factor
FROM loads GROUP BY device_id, "month"
