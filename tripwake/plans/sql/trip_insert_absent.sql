SELECT *, false AS inserted FROM trip
UNION ALL BY NAME
SELECT event_no_trip AS trip_id, first(vehicle_id ORDER BY seq) AS vehicle_id, true AS inserted
FROM staged_readings ANTI JOIN trip ON event_no_trip = trip.trip_id
WHERE event_no_trip IS NOT NULL
GROUP BY event_no_trip
