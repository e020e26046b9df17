screened_readings AS (
    SELECT m.*, r.* EXCLUDE (message_id, received_at, polled_vehicle_id, payload),
           floor(epoch(m.received_at) / 1000)::BIGINT AS flush_no,
           CASE WHEN r.message_id IS NULL THEN 'malformed'
                WHEN event_no_trip IS NULL THEN 'missing_trip'
                WHEN tstamp IS NULL THEN 'missing_time'
                WHEN NOT list_contains(present, 'EVENT_NO_STOP') THEN 'missing_stop'
                WHEN gps_latitude NOT BETWEEN 45.2 AND 45.7 THEN 'lat_range'
                WHEN gps_longitude NOT BETWEEN -124 AND -122 THEN 'lon_range' END AS own_flaw
    FROM breadcrumb_messages AS m LEFT JOIN readings AS r ON m.message_id = r.message_id
),
distinct_readings AS (
    SELECT *,
           CASE WHEN own_flaw IS NOT NULL THEN own_flaw
                WHEN row_number() OVER copies > 1 THEN 'duplicate'
                WHEN meters < 0 THEN 'negative_meters' END AS early_reason
    FROM screened_readings
    WINDOW copies AS (
        PARTITION BY own_flaw, vehicle_id, event_no_trip, event_no_stop, act_time, meters
        ORDER BY received_at, message_id)
),
reading_verdicts AS (
    SELECT *,
           CASE WHEN early_reason IS NOT NULL THEN early_reason
                WHEN opd_date <> first(opd_date) OVER arrivals THEN 'other_date'
                WHEN NOT list_contains(present, 'METERS') THEN 'missing_meters'
                WHEN gps_latitude IS NULL AND gps_longitude IS NULL THEN 'no_position'
                ELSE 'ok' END AS reason
    FROM distinct_readings
    WINDOW arrivals AS (PARTITION BY early_reason, flush_no ORDER BY received_at, message_id)
)
