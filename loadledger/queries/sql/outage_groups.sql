WITH RECURSIVE cuts AS (
    SELECT DISTINCT device_id, area, hour_start FROM complete JOIN meters USING (device_id)
    WHERE wattage = 0 AND area IS NOT NULL
),
reached(device_id, other) AS (
    SELECT device_id, device_id FROM cuts
    UNION
    SELECT reached.device_id, far.device_id
    FROM reached
    JOIN cuts AS near ON near.device_id = reached.other
    JOIN cuts AS far USING (area, hour_start)
)
SELECT device_id, area, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT hour_start) AS cut_hours
FROM cuts JOIN reached USING (device_id) GROUP BY ALL
