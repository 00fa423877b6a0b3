SELECT "timestamp", device_id, property_type, tier_name, rate_pence_per_kwh, kwh::DOUBLE AS kwh,
       cost::DOUBLE AS cost_gbp
FROM priced
