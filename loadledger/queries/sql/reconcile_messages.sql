SELECT device_id, hour_start, m.nw / (m.n * 1e9) AS message_w, r.nw / (r.n * 1e9) AS reading_w,
       CASE WHEN r.n IS NULL THEN 'missing'
            WHEN 4 * abs(m.nw * r.n - r.nw * m.n) <= abs(r.nw) * m.n THEN 'agree'
            ELSE 'differ' END AS status
FROM (SELECT device_id, hour_start, sum(nw) AS nw, count(*) AS n FROM samples GROUP BY ALL) AS m
LEFT JOIN (
    SELECT device_id, hour_start, sum(nw) AS nw, count(*) AS n FROM complete GROUP BY ALL
) AS r USING (device_id, hour_start)
