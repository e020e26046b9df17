-- uses: located
SELECT route_id, direction,
       row_number() OVER (
           PARTITION BY route_id, direction ORDER BY n_slow DESC, cell_y, cell_x) AS cell_rank,
       cell_y, cell_x, n_readings, n_slow, n_slow_trips, mean_speed
FROM (
    SELECT route_id, direction, cell_y, cell_x, count(*) AS n_readings,
           count(*) FILTER (speed < 2) AS n_slow,
           count(DISTINCT trip_id) FILTER (speed < 2) AS n_slow_trips, avg(speed) AS mean_speed
    FROM speeds JOIN trip USING (trip_id)
    WHERE route_id IS NOT NULL AND direction IN ('Out', 'Back')
    GROUP BY ALL
)
WHERE n_slow > 0
QUALIFY cell_rank <= 10
