WITH instants AS (
    SELECT device_id, "timestamp", if(count(DISTINCT wattage) = 1, min(wattage), NULL) AS wattage
    FROM complete GROUP BY ALL
)
SELECT device_id, min("timestamp") AS spell_start, max("timestamp") AS spell_end,
       count(*) AS timestamp_count, wattage
FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY device_id, wattage ORDER BY "timestamp") AS spell
    FROM instants
)
WHERE wattage IS NOT NULL
GROUP BY device_id, wattage, spell HAVING count(*) >= 6
