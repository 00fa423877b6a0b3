SELECT device_id, "timestamp", wattage, (wattage > 800)::INT AS over_thresh FROM clean
