rush_points AS (
    SELECT route_id, direction, if(hour(tstamp) < 12, 'morning', 'evening') AS rush,
           longitude, latitude, floor(speed)::BIGINT AS speed
    FROM speeds JOIN trip USING (trip_id)
    WHERE speeds.speed <= 100 AND hour(tstamp) IN (7, 8, 16, 17) AND service_key = 'Weekday'
      AND route_id IS NOT NULL AND direction IN ('Out', 'Back')
)
