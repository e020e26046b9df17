-- uses: visits
SELECT a.route_number, a.location_id AS from_location_id, b.location_id AS to_location_id,
       count(*) AS n_runs, quantile_cont(actual, 0.5) AS p50_seconds,
       quantile_cont(actual, 0.9) AS p90_seconds, avg(scheduled) AS mean_scheduled_seconds,
       sum(actual - scheduled)::BIGINT AS delay_added_seconds
FROM (
    SELECT *, b.arrive_time - a.arrive_time AS actual, b.stop_time - a.stop_time AS scheduled
    FROM hops
)
WHERE a.route_number = b.route_number AND actual >= 0
GROUP BY ALL
