WITH records AS (
    SELECT device_id, coalesce(changed_at, TIMESTAMP '0001-01-01') AS "timestamp",
           op IS DISTINCT FROM 'remove' AS present, property_type AS entered_type
    FROM (FROM device_updates UNION ALL BY NAME FROM devices)
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT "month", coalesce(present, false) AS registered,
       coalesce(if(present, nullif(lower(trim(entered_type, ' ')), ''), NULL), 'unknown')
           AS property_type,
       count(DISTINCT device_id) AS meters, count(*) AS reading_count, sum(kwh)::DOUBLE AS total_kwh
FROM clean ASOF LEFT JOIN records USING (device_id, "timestamp")
GROUP BY ALL
