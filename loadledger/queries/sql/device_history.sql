WITH states AS (
    SELECT device_id, changed_at,
           if(op = 'remove', NULL, struct_pack(location, property_type, occupants)) AS state
    FROM (FROM device_updates UNION ALL BY NAME FROM devices)
    QUALIFY row_number() OVER (PARTITION BY device_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST)
              AS valid_to
    FROM changes
)
SELECT device_id,
       (row_number() OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST))::INT AS version,
       changed_at AS valid_from, valid_to, state.*
FROM periods WHERE state IS NOT NULL
