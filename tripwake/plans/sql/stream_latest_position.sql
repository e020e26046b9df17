-- uses: message_texts, readings
SELECT vehicle_id, message_id, tstamp, gps_latitude AS latitude, gps_longitude AS longitude,
       event_no_trip AS trip_id
FROM readings
WHERE vehicle_id IS NOT NULL AND tstamp IS NOT NULL
  AND latitude BETWEEN 45.2 AND 45.7 AND longitude BETWEEN -124 AND -122
QUALIFY row_number() OVER (PARTITION BY vehicle_id
                           ORDER BY tstamp DESC, received_at, message_id) = 1
