SELECT message_id, device_id, sent_at, status, voltage, "current", wattage FROM messages
