-- uses: located, tracks
SELECT trip_id, route_id, vehicle_id, direction, min(tstamp) AS started_at, max(tstamp) AS ended_at,
       count(*) AS n_points, coalesce(sum(step_meters), 0) AS path_meters,
       path_meters / nullif(epoch(ended_at - started_at), 0) AS mean_speed, max(speed) AS top_speed
FROM tracks LEFT JOIN trip USING (trip_id)
GROUP BY trip_id, route_id, vehicle_id, direction
