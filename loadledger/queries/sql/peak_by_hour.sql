SELECT hour_of_day AS "hour",
       round((sum(nw) // count(*))::DECIMAL(24, 0) * 0.000000001, 1)::DOUBLE AS avg_wattage_w,
       round(max(w), 1)::DOUBLE AS peak_wattage_w,
       round(((sum(kwh) * 1000000000)::HUGEINT // count(*))::DECIMAL(24, 0) * 0.000001, 4)::DOUBLE
           AS avg_kwh,
       count(*) AS reading_count
FROM clean GROUP BY hour_of_day ORDER BY hour_of_day
