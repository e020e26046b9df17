-- uses: staged
WITH steps AS (
    SELECT seq, lag(seq) OVER trip AS previous_seq, trip_id, tstamp,
           meters - lag(meters) OVER trip AS odometer_meters,
           2 * 6371000 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER trip) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER trip))
               * sin(radians(longitude - lag(longitude) OVER trip) / 2) ** 2)) AS gps_meters
    FROM staged WHERE is_fix AND trip_id IS NOT NULL AND isfinite(meters)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp, seq)
)
SELECT *,
       CASE WHEN odometer_meters < 0 THEN 'odometer_backwards'
            WHEN gps_meters - odometer_meters > 200 THEN 'gps_jump'
            WHEN odometer_meters - 2 * gps_meters > 200 THEN 'odometer_jump' END AS fault
FROM steps WHERE fault IS NOT NULL
