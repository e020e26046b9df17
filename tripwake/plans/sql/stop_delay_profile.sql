-- uses: visits
SELECT route_number, direction, location_id, floor(stop_time / 10800)::INTEGER AS band,
       count(*) AS n_visits, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay, max(delay) AS max_delay
FROM (SELECT *, arrive_time - stop_time AS delay FROM visits)
WHERE route_number IS NOT NULL AND delay IS NOT NULL AND direction IN (0, 1)
  AND (arrive_time > leave_time) IS NOT TRUE
GROUP BY 1, 2, 3, 4
