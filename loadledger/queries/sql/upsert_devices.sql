SELECT device_id, location, property_type, occupants, changed_at FROM device_updates
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND op <> 'remove'
UNION ALL
SELECT device_id, location, property_type, occupants, NULL
FROM devices ANTI JOIN device_updates USING (device_id)
