WITH days AS (
    SELECT device_id, "date", count(DISTINCT hour_of_day) AS hours FROM complete GROUP BY ALL
),
lives AS (SELECT min("date") AS installed, max("date") AS removed FROM days GROUP BY device_id)
SELECT * EXCLUDE (hours), hours / (24 * expected_meters) AS collection_rate
FROM (
    SELECT "date",
           (SELECT count(*) FROM lives WHERE "date" BETWEEN installed AND removed)
               AS expected_meters,
           count(*) AS reporting_meters, count_if(hours = 24)::BIGINT AS complete_meters,
           sum(hours) AS hours
    FROM days GROUP BY "date"
)
