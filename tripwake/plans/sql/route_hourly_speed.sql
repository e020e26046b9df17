SELECT route_id, direction, service_key, hour(tstamp)::INTEGER AS hour_of_day,
       count(*) AS n_readings,
       count(DISTINCT trip_id) AS n_trips, avg(speed) AS mean_speed,
       quantile_cont(speed, 0.5) AS p50_speed, quantile_cont(speed, 0.85) AS p85_speed
FROM breadcrumb JOIN trip USING (trip_id)
WHERE tstamp IS NOT NULL AND isfinite(speed) AND speed >= 0
  AND route_id IS NOT NULL AND direction IS NOT NULL AND service_key IS NOT NULL
GROUP BY ALL
