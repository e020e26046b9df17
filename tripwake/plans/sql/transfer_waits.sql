-- uses: visits
SELECT a.visit_id, a.location_id, a.route_number AS from_route, d.visit_id AS to_visit_id,
       d.route_number AS to_route, d.leave_time - a.arrive_time AS wait_seconds
FROM visits AS a JOIN visits AS d USING (service_date, location_id)
WHERE a.route_number <> d.route_number AND a.trip_id <> d.trip_id
  AND wait_seconds BETWEEN 60 AND 1800
QUALIFY row_number() OVER (PARTITION BY a.visit_id ORDER BY d.leave_time, d.visit_id) = 1
