SELECT device_id, message_id, sent_at, received_at, wattage FROM samples
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY sent_at DESC, message_id DESC) = 1
