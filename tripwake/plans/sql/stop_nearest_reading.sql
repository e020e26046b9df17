-- uses: located, visits
SELECT visit_id, v.trip_id, location_id, arrived_at, tstamp, latitude, longitude
FROM (SELECT *, service_date + to_seconds(arrive_time) AS arrived_at FROM visits) AS v
LEFT JOIN located ON located.trip_id = v.trip_id AND abs(epoch(tstamp - arrived_at)) <= 60
WHERE arrived_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY visit_id ORDER BY abs(epoch(tstamp - arrived_at)), tstamp, latitude, longitude) = 1
