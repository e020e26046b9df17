-- uses: visits
SELECT a.location_id AS from_location_id, b.location_id AS to_location_id,
       count(DISTINCT b.visit_id) AS n_runs, count(*) AS n_readings,
       count(*) FILTER (speed < 2) AS n_slow, avg(speed) AS mean_speed
FROM hops JOIN breadcrumb ON breadcrumb.trip_id = a.trip_id
WHERE isfinite(speed) AND speed >= 0 AND tstamp > a.service_date + to_seconds(a.leave_time)
  AND tstamp <= b.service_date + to_seconds(b.arrive_time)
GROUP BY ALL
