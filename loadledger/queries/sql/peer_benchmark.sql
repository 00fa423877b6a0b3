SELECT *, count(*) OVER peers AS peer_count,
       median(round(avg_wattage_w * 10)) OVER peers / 10 AS peer_median_w,
       (rank() OVER (peers ORDER BY avg_wattage_w) - 1) / count(*) OVER peers AS share_below
FROM (
    SELECT device_id, meter_type AS property_type, occupants,
           round((sum(nw) // count(*))::DECIMAL(24, 0) * 0.000000001, 1)::DOUBLE AS avg_wattage_w
    FROM clean JOIN meters USING (device_id) GROUP BY ALL
)
WINDOW peers AS (PARTITION BY property_type, occupants)
