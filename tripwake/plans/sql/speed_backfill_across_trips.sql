-- uses: staged
WITH steps AS (
    SELECT seq, trip_id, tstamp, act_time, odometer - lag(odometer) OVER trip AS d_meters,
           epoch(tstamp - lag(tstamp) OVER trip)::BIGINT AS d_seconds,
           if(d_seconds = 0, 0, d_meters / d_seconds) AS own
    FROM (SELECT *, if(isfinite(meters), meters, NULL) AS odometer FROM staged)
    WHERE trip_id IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id ORDER BY act_time, seq)
)
SELECT seq, trip_id, tstamp, d_meters, d_seconds,
       last_value(own IGNORE NULLS) OVER backwards AS speed,
       (last_value(if(own IS NULL, NULL, trip_id) IGNORE NULLS) OVER backwards <> trip_id)
           IS TRUE AS borrowed
FROM steps
WINDOW backwards AS (ORDER BY trip_id DESC, act_time DESC, seq DESC)
