-- uses: staged
WITH arrivals AS (
    SELECT *, (tstamp <= max(tstamp) OVER earlier) IS TRUE AS late
    FROM staged WHERE trip_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY trip_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), positions AS (
    SELECT seq, last_value(if(isfinite(latitude), latitude, NULL) IGNORE NULLS) OVER trip AS y,
           last_value(if(isfinite(longitude), longitude, NULL) IGNORE NULLS) OVER trip AS x
    FROM arrivals WHERE NOT late WINDOW trip AS (PARTITION BY trip_id ORDER BY seq)
), steps AS (
    SELECT seq, (meters - lag(meters) OVER trip) / epoch(tstamp - lag(tstamp) OVER trip) AS speed
    FROM arrivals WHERE NOT late AND isfinite(meters) AND meters >= 0
    WINDOW trip AS (PARTITION BY trip_id ORDER BY seq)
)
SELECT seq, trip_id, tstamp, late, y AS latitude, x AS longitude, speed
FROM arrivals LEFT JOIN positions USING (seq) LEFT JOIN steps USING (seq)
