-- uses: located
SELECT zoom, floor((longitude + 180) / 360 * 2 ** zoom)::BIGINT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)::BIGINT AS tile_y,
       count(*) AS n_readings, count(*) FILTER (speed < 2) AS n_slow, avg(speed) AS mean_speed
FROM (SELECT *, unnest(range(10, 17))::INTEGER AS zoom FROM speeds)
GROUP BY ALL
