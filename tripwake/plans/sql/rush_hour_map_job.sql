-- uses: located, rush_points
SELECT route_id, direction, rush, longitude, latitude, speed FROM rush_points
