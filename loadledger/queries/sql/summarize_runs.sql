SELECT device_id, run_grp, min("timestamp") AS window_start, max("timestamp") AS window_end,
       count(*) AS consecutive_hours,
       round(((sum(w) * 1000000000)::HUGEINT // count(*))::DECIMAL(24, 0) * 0.000000001, 1)::DOUBLE
           AS avg_wattage_w,
       round(max(w), 1)::DOUBLE AS max_wattage_w
FROM (SELECT *, wattage::VARCHAR::DECIMAL(24, 9) AS w FROM {{label_runs}} WHERE wattage > 800)
GROUP BY ALL HAVING consecutive_hours >= 3
