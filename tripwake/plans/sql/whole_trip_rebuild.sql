-- uses: staged
WITH kept AS (
    SELECT * FROM staged
    WHERE trip_id IS NOT NULL AND (is_fix AND meters >= 0 AND isfinite(meters)) IS NOT FALSE
    QUALIFY seq = min(seq) OVER (PARTITION BY vehicle_id, trip_id, event_no_stop, act_time, meters)
), steps AS (
    SELECT tstamp, seq, trip_id,
           last_value(latitude IGNORE NULLS) OVER trip AS latitude,
           last_value(longitude IGNORE NULLS) OVER trip AS longitude,
           meters - lag(meters) OVER trip AS d_meters,
           epoch(tstamp - lag(tstamp) OVER trip) AS d_seconds
    FROM kept WINDOW trip AS (PARTITION BY trip_id ORDER BY tstamp, seq)
)
SELECT tstamp, latitude, longitude,
       last_value(if(d_seconds = 0, 0, d_meters / d_seconds) IGNORE NULLS)
           OVER (PARTITION BY trip_id ORDER BY tstamp DESC, seq DESC) AS speed,
       trip_id, true AS rebuilt
FROM steps
UNION ALL
SELECT *, false FROM breadcrumb ANTI JOIN kept USING (trip_id)
