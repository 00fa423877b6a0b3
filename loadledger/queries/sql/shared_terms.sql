-- Terms that the definitions share. "w" is the wattage as a decimal, "nw" in whole nanowatts.
-- A mean is rounded exactly by first cutting it to nanowatts, which never crosses a half.
WITH both_feeds AS NOT MATERIALIZED (
    SELECT *, false AS is_late FROM readings
    UNION ALL BY NAME
    SELECT *, true AS is_late FROM late_readings
),
complete_rows AS NOT MATERIALIZED (
    SELECT *,
           wattage::VARCHAR::DECIMAL(24, 9) AS w,
           (w * 1000000000)::HUGEINT AS nw,
           (CASE WHEN abs(nw) % 1000000 = 500000 THEN 2 * round(w * 500) ELSE round(w * 1000) END)
               ::DECIMAL(20, 0) * 0.000001 AS kwh,
           hour("timestamp")::INT AS hour_of_day,
           date_trunc('hour', "timestamp")::TIMESTAMP AS hour_start,
           "timestamp"::DATE AS "date",
           strftime("timestamp", '%Y-%m') AS "month",
           weekofyear("timestamp")::INT AS iso_week,
           isoyear("timestamp")::INT AS iso_year,
           if(isodow("timestamp") >= 6, 'Weekend', 'Weekday') AS day_type
    FROM both_feeds
    WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL AND is_anomaly IS NOT NULL
      AND isfinite(voltage) AND isfinite("current") AND isfinite(wattage)
),
complete AS (SELECT * FROM complete_rows WHERE NOT is_late),
clean AS (SELECT * FROM complete WHERE is_anomaly = 0),
winners AS (
    SELECT * FROM complete_rows WHERE is_late
    QUALIFY row_number() OVER (
        PARTITION BY device_id, "timestamp" ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
corrected AS (
    SELECT * FROM complete ANTI JOIN winners USING (device_id, "timestamp")
    UNION ALL
    SELECT * FROM winners
),
loads AS (
    SELECT device_id, hour_start, "month", sum(nw) AS nw, count(*) AS n,
           sum(nw) / (count(*) * 1e9) AS load_w
    FROM clean GROUP BY device_id, hour_start, "month"
),
fleet AS (
    SELECT hour_start, "month", fsum(nw / n) / 1e9 AS fleet_w, count(*) AS meters
    FROM loads GROUP BY ALL
),
meters AS (
    SELECT *,
           coalesce(nullif(lower(trim(property_type, ' ')), ''), 'unknown') AS meter_type,
           nullif(trim(regexp_extract(location, ',([^,]*)$', 1), ' '), '') AS area
    FROM devices
),
bands AS (SELECT *, rate_pence_per_kwh::DECIMAL(10, 6) AS rate FROM tariff_rates),
priced AS (
    SELECT *, kwh * rate * 0.01 AS cost
    FROM clean
    JOIN meters USING (device_id)
    JOIN bands ON start_hour <= hour_of_day AND hour_of_day < end_hour
),
data_lines AS (
    SELECT file_id, file_name, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line
    FROM (
        SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
        FROM feed_files
    )
),
line_fields AS (
    SELECT *, string_split(line, ',') AS fields,
           fields[list_position(header, 'timestamp')] AS t,
           fields[list_position(header, 'device_id')] AS d,
           fields[list_position(header, 'voltage')] AS v,
           fields[list_position(header, 'current')] AS c,
           fields[list_position(header, 'wattage')] AS w,
           if(list_contains(header, 'is_anomaly'),
              fields[list_position(header, 'is_anomaly')], '0') AS a
    FROM data_lines
),
feed_lines AS (
    SELECT file_id, file_name, line,
           if(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t AND t >= '0001',
              try_cast(t AS TIMESTAMP), NULL) AS "timestamp",
           nullif(d, '') AS device_id,
           if(regexp_full_match(v, '[-+.0-9eE]+'), try_cast(v AS DOUBLE), NULL) AS voltage,
           if(regexp_full_match(c, '[-+.0-9eE]+'), try_cast(c AS DOUBLE), NULL) AS "current",
           if(regexp_full_match(w, '[-+.0-9eE]+'), try_cast(w AS DOUBLE), NULL) AS wattage,
           if(regexp_full_match(a, '[-+]?[0-9]+'), try_cast(a AS INT), NULL) AS is_anomaly,
           round_even(try_cast(wattage::VARCHAR AS DECIMAL(24, 9)), 3)::DECIMAL(20, 3) * 0.001
               AS kwh,
           CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN "timestamp" IS NULL THEN 'timestamp'
                WHEN device_id IS NULL THEN 'device_id'
                WHEN isfinite(voltage) IS NOT TRUE THEN 'voltage'
                WHEN isfinite("current") IS NOT TRUE THEN 'current'
                WHEN isfinite(wattage) IS NOT TRUE THEN 'wattage'
                WHEN is_anomaly IS NULL THEN 'is_anomaly' END AS reason
    FROM line_fields
),
payload_numbers AS (
    SELECT *, list_transform(
        ['voltage', 'current', 'wattage'],
        lambda k: if(json_type(body, k) IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                     try_cast(json_extract_string(body, k) AS DOUBLE), NULL)) AS numbers
    FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM meter_messages)
),
messages AS (
    SELECT message_id, received_at, device_id, sent_at,
           CASE WHEN device_id IS NULL THEN 'no_device'
                WHEN sent_at IS NULL THEN 'no_time'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
                WHEN numbers[3] IS NULL THEN 'no_wattage'
                ELSE 'ok' END AS status,
           if(status = 'ok', numbers[1], NULL) AS voltage,
           if(status = 'ok', numbers[2], NULL) AS "current",
           if(status = 'ok', numbers[3], NULL) AS wattage
    FROM payload_numbers
),
samples AS (
    SELECT *, date_trunc('hour', sent_at)::TIMESTAMP AS hour_start,
           (wattage::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT AS nw
    FROM messages WHERE status = 'ok'
)
