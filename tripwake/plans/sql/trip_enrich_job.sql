-- uses: stop_texts, stop_verdicts
SELECT trip_id, coalesce(new_route, route_id) AS route_id, vehicle_id,
       coalesce(new_service_key, service_key) AS service_key,
       coalesce(new_direction, direction) AS direction
FROM trip LEFT JOIN trip_updates USING (trip_id, vehicle_id)
