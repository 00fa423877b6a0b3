SELECT device_id, count(*) AS key_count, bool_or(update_id IS NULL) AS already_registered
FROM (
    SELECT device_id, NULL AS update_id FROM devices
    UNION
    SELECT device_id, update_id FROM device_updates WHERE op = 'add'
)
GROUP BY device_id HAVING count(*) > 1
