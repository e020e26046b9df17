tracks AS (
    SELECT *, row_number() OVER track AS point_no, lag(tstamp) OVER track AS last_time,
           lag(latitude) OVER track AS last_latitude, lag(longitude) OVER track AS last_longitude,
           2 * 6371000 * asin(sqrt(sin(radians(latitude - last_latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(last_latitude))
               * sin(radians(longitude - last_longitude) / 2) ** 2)) AS step_meters
    FROM (
        SELECT trip_id, tstamp, latitude, longitude, max(speed) FILTER (isfinite(speed)) AS speed
        FROM located WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL GROUP BY ALL
    )
    WINDOW track AS (PARTITION BY trip_id ORDER BY tstamp, latitude, longitude)
)
