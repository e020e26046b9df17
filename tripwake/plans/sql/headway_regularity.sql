-- uses: visits
SELECT service_date, route_number, direction, location_id, count(gap) AS n_headways,
       count(*) FILTER (gap < 120) AS n_bunched, avg(gap) AS mean_headway, max(gap) AS max_headway,
       sum(gap ** 2) / nullif(2 * sum(gap), 0) AS actual_wait,
       sum(planned_gap ** 2) / nullif(2 * sum(planned_gap), 0) AS scheduled_wait
FROM (
    SELECT *, leave_time - lag(leave_time) OVER (stop ORDER BY leave_time) AS gap,
           stop_time - lag(stop_time) OVER (stop ORDER BY stop_time) AS planned_gap
    FROM visits WHERE route_number IS NOT NULL AND leave_time IS NOT NULL AND direction IN (0, 1)
    WINDOW stop AS (PARTITION BY service_date, route_number, direction, location_id)
)
GROUP BY ALL
HAVING n_headways > 0
