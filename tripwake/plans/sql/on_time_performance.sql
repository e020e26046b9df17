-- uses: visits
SELECT CASE grouping(route_number, service_date)
           WHEN 0 THEN 'route_day' WHEN 1 THEN 'route' ELSE 'network' END AS grain,
       route_number, service_date, count(*) AS n_visits, count(*) FILTER (delay < -60) AS n_early,
       count(*) FILTER (delay BETWEEN -60 AND 300) AS n_on_time,
       count(*) FILTER (delay > 300) AS n_late, n_on_time / n_visits AS on_time_share,
       avg(delay) AS mean_delay
FROM (SELECT *, leave_time - stop_time AS delay FROM visits)
WHERE route_number IS NOT NULL AND delay IS NOT NULL
GROUP BY ROLLUP (route_number, service_date)
HAVING n_visits > 0
