SELECT 'breadcrumb' AS table_name, trip_id, count(*) AS n_rows,
       count(DISTINCT (tstamp, latitude, longitude, speed)) AS n_distinct_rows
FROM breadcrumb ANTI JOIN trip USING (trip_id) WHERE trip_id IS NOT NULL GROUP BY trip_id
UNION ALL
SELECT 'stopevent', trip_id, count(*),
       count(DISTINCT (vehicle_number, route_number, direction, service_key))
FROM stopevent ANTI JOIN trip USING (trip_id) WHERE trip_id IS NOT NULL GROUP BY trip_id
