SELECT device_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS silent_until
FROM messages WHERE device_id IS NOT NULL
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM messages))
    > received_at + INTERVAL 1 HOUR
