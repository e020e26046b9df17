-- uses: message_texts, readings, reading_verdicts, checked_readings, loaded_readings, stop_texts, stop_verdicts
WITH known_trips AS (
    SELECT * FROM trip
    UNION ALL BY NAME
    SELECT event_no_trip AS trip_id,
           first(vehicle_id ORDER BY received_at, message_id) AS vehicle_id
    FROM accepted WHERE event_no_trip NOT IN (SELECT trip_id FROM trip) GROUP BY 1
), trips AS (
    SELECT * FROM (
        SELECT 1 AS run_no, * FROM trip
        UNION ALL
        SELECT 2, trip_id, coalesce(new_route, route_id), vehicle_id,
               coalesce(new_service_key, service_key), coalesce(new_direction, direction)
        FROM known_trips LEFT JOIN trip_updates USING (trip_id, vehicle_id))
    WHERE (service_key IN ('Weekday', 'Saturday', 'Sunday')) IS NOT FALSE
      AND (direction IN ('Out', 'Back')) IS NOT FALSE
), offered AS (
    SELECT 'trip' AS table_name, * FROM trips
    UNION ALL BY NAME
    SELECT 'breadcrumb' AS table_name, *
    FROM (SELECT unnest([1, 2]) AS run_no, * FROM breadcrumb
          UNION ALL BY NAME SELECT 2 AS run_no, * FROM loaded_readings) AS r
    WHERE trip_id IS NULL OR trip_id IN (SELECT trip_id FROM trips WHERE run_no = r.run_no)
    UNION ALL BY NAME
    SELECT 'stopevent' AS table_name,
           * RENAME (vehicle_number AS vehicle_id, route_number AS route_id)
    FROM (SELECT unnest([1, 2]) AS run_no, * FROM stopevent
          UNION ALL BY NAME SELECT 2 AS run_no, * FROM loaded_events)
    WHERE (length(direction) > 10 OR length(service_key) > 10) IS NOT TRUE
), sent AS (
    SELECT * FROM offered
    EXCEPT ALL
    SELECT * REPLACE (2 AS run_no) FROM offered WHERE run_no = 1
)
SELECT run_no, table_name,
       if(run_no = 2 AND table_name = 'trip'
          AND trip_id IN (SELECT trip_id FROM trips WHERE run_no = 1), 'update', 'insert') AS action,
       * EXCLUDE (run_no, table_name)
FROM sent
