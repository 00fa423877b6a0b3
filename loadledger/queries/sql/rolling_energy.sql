WITH days AS (SELECT device_id, "date", sum(kwh) AS kwh FROM clean GROUP BY ALL)
SELECT device_id, today."date", today.kwh::DOUBLE AS daily_kwh,
       (sum(other.kwh) FILTER (today."date" - other."date" < 7))::DOUBLE AS week_kwh,
       count_if(today."date" - other."date" < 7)::INT AS week_days,
       (sum(other.kwh) FILTER (today."date" - other."date" >= 7))::DOUBLE AS previous_week_kwh,
       count_if(today."date" - other."date" >= 7)::INT AS previous_week_days
FROM days AS today JOIN days AS other USING (device_id)
WHERE today."date" - other."date" BETWEEN 0 AND 13
GROUP BY device_id, today."date", today.kwh
