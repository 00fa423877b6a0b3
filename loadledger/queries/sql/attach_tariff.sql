SELECT "timestamp", device_id, voltage, "current", wattage, is_anomaly,
       tier_name, rate_pence_per_kwh
FROM complete JOIN tariff_rates ON start_hour <= hour_of_day AND hour_of_day < end_hour
