texts AS (
    SELECT snapshot_id, vehicle_key, generate_subscripts(records, 1) AS record_no,
           unnest(records)::VARCHAR AS payload
    FROM (
        SELECT snapshot_id, entry.key AS vehicle_key, json_extract(entry.value, '$[*]') AS records
        FROM vehicle_snapshots,
             json_each(if(json_valid(body) AND body SIMILAR TO '(?s)\s*\{.*', body, '{}')) AS entry
    )
)
