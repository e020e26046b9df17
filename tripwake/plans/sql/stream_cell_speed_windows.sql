-- uses: located
SELECT time_bucket(INTERVAL 5 MINUTE, tstamp) - to_minutes(age) AS window_start,
       floor(latitude * 100)::BIGINT AS cell_y, floor(longitude * 100)::BIGINT AS cell_x,
       count(*) AS n_readings, count(*) FILTER (speed < 2) AS n_slow, avg(speed) AS mean_speed,
       min(speed) AS min_speed
FROM (SELECT *, unnest([0, 5, 10]) AS age FROM speeds WHERE tstamp IS NOT NULL)
GROUP BY 1, 2, 3
