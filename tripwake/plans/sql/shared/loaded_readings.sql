steps AS (
    SELECT tstamp, event_no_trip AS trip_id, flush_no, row_number() OVER trip AS place,
           last_value(gps_latitude IGNORE NULLS) OVER trip AS latitude,
           last_value(gps_longitude IGNORE NULLS) OVER trip AS longitude,
           meters - lag(meters) OVER trip AS d_meters,
           epoch(tstamp - lag(tstamp) OVER trip) AS d_seconds
    FROM accepted
    WINDOW trip AS (PARTITION BY flush_no, event_no_trip ORDER BY act_time, received_at, message_id)
),
loaded_readings AS (
    SELECT tstamp, latitude, longitude,
           last_value(if(d_seconds = 0, 0, d_meters / d_seconds) IGNORE NULLS)
               OVER (PARTITION BY flush_no, trip_id ORDER BY place DESC) AS speed,
           trip_id
    FROM steps
)
