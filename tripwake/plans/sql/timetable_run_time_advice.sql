-- uses: visits
SELECT a.route_number, a.location_id AS first_location_id, z.location_id AS last_location_id,
       floor(a.stop_time / 10800)::INTEGER AS band, count(*) AS n_trips,
       median(scheduled) AS scheduled_seconds, median(actual) AS run_seconds,
       quantile_cont(actual, 0.95) AS cycle_seconds,
       avg((actual > scheduled)::INTEGER) AS overrun_share
FROM (
    SELECT *, z.arrive_time - a.leave_time AS actual, z.stop_time - a.stop_time AS scheduled
    FROM trip_ends
)
WHERE a.n_stops >= 2 AND actual > 0 AND a.route_number IS NOT NULL
GROUP BY ALL
