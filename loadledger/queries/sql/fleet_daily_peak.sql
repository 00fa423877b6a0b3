SELECT hour_start::DATE AS "date",
       hour(first(hour_start ORDER BY fleet_w DESC, hour_start))::INT AS peak_hour,
       max(fleet_w) AS peak_w, first(meters ORDER BY fleet_w DESC, hour_start) AS peak_meters,
       favg(fleet_w) AS mean_w
FROM fleet GROUP BY ALL
