dated AS (
    SELECT *, if(opd_date SIMILAR TO '\d\d[A-Za-z]{3}\d{4}(:\d\d){3}',
                 try_strptime(opd_date, '%d%b%Y:%H:%M:%S'), NULL) AS midnight
    FROM staged_readings
),
staged AS (
    SELECT *, event_no_trip AS trip_id, midnight + to_seconds(act_time) AS tstamp,
           gps_latitude AS latitude, gps_longitude AS longitude,
           latitude BETWEEN 45.2 AND 45.7 AND longitude BETWEEN -124 AND -122 AS is_fix
    FROM dated WHERE midnight IS NOT NULL AND act_time IS NOT NULL
)
