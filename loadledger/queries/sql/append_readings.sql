SELECT "month" AS reading_month, count_if(NOT is_late)::BIGINT AS rows_before,
       count(*) AS rows_after, sum(kwh)::DOUBLE AS total_kwh
FROM complete_rows GROUP BY ALL
