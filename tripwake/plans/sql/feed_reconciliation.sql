SELECT coalesce(t.trip_id, e.trip_id) AS trip_id, count(e.trip_id) AS n_events,
       count(*) FILTER (vehicle_number = vehicle_id) AS n_matched,
       count(DISTINCT (route_number, e.service_key, e.direction))
           FILTER (vehicle_number = vehicle_id) AS n_variants,
       CASE WHEN count(t.trip_id) = 0 THEN 'unknown_trip'
            WHEN n_events = 0 THEN 'no_events'
            WHEN n_matched = 0 THEN 'vehicle_mismatch'
            WHEN n_variants > 1 THEN 'conflicting'
            WHEN bool_or(vehicle_number = vehicle_id AND (route_number IS DISTINCT FROM route_id
                OR e.service_key IS DISTINCT FROM t.service_key
                OR e.direction IS DISTINCT FROM t.direction)) THEN 'trip_differs'
            ELSE 'consistent' END AS status
FROM trip AS t FULL JOIN stopevent AS e ON t.trip_id = e.trip_id
WHERE coalesce(t.trip_id, e.trip_id) IS NOT NULL
GROUP BY 1
