WITH ids AS (
    SELECT device_id,
           CASE WHEN count(devices.device_id) = 0 THEN 'unregistered'
                WHEN count("timestamp") = 0 THEN 'silent' ELSE 'ok' END AS status,
           count("timestamp") AS reading_count,
           min("timestamp") AS first_seen, max("timestamp") AS last_seen,
           translate(trim(device_id, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM complete FULL JOIN devices USING (device_id) GROUP BY ALL
)
SELECT * EXCLUDE (spelling),
       if(status = 'unregistered',
          min(device_id) FILTER (status <> 'unregistered') OVER (PARTITION BY spelling),
          NULL) AS suggested_id
FROM ids
