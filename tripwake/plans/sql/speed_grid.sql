-- uses: located
SELECT cell_y, cell_x, count(*) AS n_readings, avg(speed) AS mean_speed, min(speed) AS min_speed,
       max(speed) AS max_speed
FROM speeds GROUP BY ALL
