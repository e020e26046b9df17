-- uses: message_texts, readings, reading_verdicts, checked_readings, loaded_readings, stop_texts, stop_verdicts
WITH trips AS (
    SELECT * FROM trip
    UNION ALL BY NAME
    SELECT event_no_trip AS trip_id,
           first(vehicle_id ORDER BY received_at, message_id) AS vehicle_id
    FROM accepted WHERE event_no_trip NOT IN (SELECT trip_id FROM trip) GROUP BY 1
), all_readings AS (
    SELECT trip_id FROM breadcrumb UNION ALL SELECT trip_id FROM loaded_readings
), events AS (
    SELECT trip_id, vehicle_number AS vehicle_id, count(*) AS n,
           count(DISTINCT (route_number, direction, service_key)) AS n_distinct
    FROM (SELECT * FROM stopevent UNION ALL BY NAME SELECT * FROM loaded_events) GROUP BY ALL
)
SELECT trip_id, coalesce(new_route, route_id) AS route_id, vehicle_id,
       coalesce(new_service_key, service_key) AS service_key,
       coalesce(new_direction, direction) AS direction,
       (SELECT count(*) FROM all_readings AS r WHERE r.trip_id = trips.trip_id) AS n_readings,
       coalesce(n, 0) AS n_stop_events, coalesce(n_distinct, 0) AS n_view_rows
FROM trips
LEFT JOIN trip_updates USING (trip_id, vehicle_id)
LEFT JOIN events USING (trip_id, vehicle_id)
