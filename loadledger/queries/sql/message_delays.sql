SELECT device_id, count(*) AS message_count, count_if(overtaken)::BIGINT AS out_of_order_count,
       count_if(delay > 7200)::BIGINT AS late_count, median(delay) AS median_delay_s,
       max(delay) AS max_delay_s
FROM (
    SELECT device_id, date_diff('microsecond', sent_at, received_at) / 1e6 AS delay,
           coalesce(sent_at < max(sent_at) OVER (
               PARTITION BY device_id ORDER BY received_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), false) AS overtaken
    FROM messages WHERE device_id IS NOT NULL AND sent_at IS NOT NULL
)
GROUP BY device_id
