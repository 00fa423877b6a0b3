WITH splits AS (
    SELECT device_id, "date" AS change_date,
           (count(*) OVER earlier)::INT AS days_before, (count(*) OVER later)::INT AS days_after,
           avg(mean_w) OVER earlier AS mean_before_w, avg(mean_w) OVER later AS mean_after_w,
           var_pop(mean_w) OVER earlier * days_before + var_pop(mean_w) OVER later * days_after
               AS squared_error
    FROM (SELECT device_id, "date", sum(nw) / (count(*) * 1e9) AS mean_w FROM clean GROUP BY ALL)
    WINDOW earlier AS (
               PARTITION BY device_id ORDER BY "date"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (
               PARTITION BY device_id ORDER BY "date"
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (squared_error) FROM splits WHERE days_before >= 7 AND days_after >= 7
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY round(squared_error, 7), change_date) = 1
