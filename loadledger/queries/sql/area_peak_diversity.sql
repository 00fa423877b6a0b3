WITH placed AS (SELECT * FROM loads JOIN meters USING (device_id) WHERE area IS NOT NULL),
joint AS (
    SELECT area, "month", max(total) AS joint_peak_w
    FROM (SELECT area, "month", hour_start, fsum(nw / n) / 1e9 AS total FROM placed GROUP BY ALL)
    GROUP BY ALL
),
own AS (
    SELECT area, "month", count(*) AS meters, fsum(peak) / 1e9 AS own_peaks_w
    FROM (SELECT area, "month", device_id, max(nw / n) AS peak FROM placed GROUP BY ALL)
    GROUP BY ALL
)
SELECT area, "month", meters, joint_peak_w, own_peaks_w,
       if(own_peaks_w > 0, joint_peak_w / own_peaks_w, NULL) AS coincidence
FROM joint JOIN own USING (area, "month")
