-- uses: message_texts, readings, stop_texts
SELECT s.message_id AS stop_message_id, r.message_id AS reading_message_id,
       event_no_trip AS trip_id, act_time, gps_latitude AS latitude, gps_longitude AS longitude
FROM stop_texts AS s
JOIN readings AS r ON event_no_trip = whole['trip_id'] AND vehicle_id = whole['vehicle_number']
WHERE well_formed AND act_time BETWEEN whole['arrive_time'] AND whole['leave_time']
  AND abs(epoch(s.received_at - r.received_at)) <= 3600
