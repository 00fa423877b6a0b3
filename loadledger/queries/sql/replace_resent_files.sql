SELECT file_name, file_id, deliveries, count(line) AS stored_rows,
       coalesce(sum(kwh), 0)::DOUBLE AS total_kwh
FROM (
    SELECT file_name, first(file_id ORDER BY delivered_at DESC, file_id DESC) AS file_id,
           count(*) AS deliveries
    FROM feed_files GROUP BY file_name
)
LEFT JOIN (FROM feed_lines WHERE reason IS NULL) USING (file_name, file_id)
GROUP BY ALL
