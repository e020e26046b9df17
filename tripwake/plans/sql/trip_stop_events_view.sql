SELECT DISTINCT e.trip_id, e.vehicle_number AS vehicle_id, e.route_number AS route_id,
       e.service_key, e.direction
FROM stopevent AS e
SEMI JOIN trip ON trip.trip_id = e.trip_id AND trip.vehicle_id = e.vehicle_number
